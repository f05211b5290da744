"""Format conversations as training text with a loss mask, using only Spark SQL functions.

A :class:`ChatTemplate` defines a finite-state machine whose state is the previous turn's role. Each
turn is one transition, which is validated and emits delimiters and the turn's text as segments.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    get,
    isnull,
    lag,
    lead,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

START_STATE = None
_ESCAPE = "\\"
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class TurnDelimiters:
    """A turn's delimiters, and whether its text and closing delimiter contribute to the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters and allowed role transitions of a chat format.

    ``transitions`` maps ``START_STATE`` and each role to the allowed next roles, each with an
    optional control string that prefixes the turn. A conversation may end on any role in ``final``.
    Roles missing from ``marks`` are written by name between the ``naming`` delimiters. ``reserved``
    strings are escaped like delimiters, although the template never emits them.
    """

    marks: Mapping[str, TurnDelimiters]
    transitions: Mapping[str | None, Mapping[str, str]]
    final: frozenset[str]
    naming: TurnDelimiters = TurnDelimiters("[ROLE]", "[/ROLE]")
    reserved: frozenset[str] = frozenset()

    def __post_init__(self):
        others = [
            delims.closing for delims in (*self.marks.values(), self.naming)
        ] + self._leads
        if len({*self.openings} - {"", *others}) < len(self.openings):
            raise ValueError(
                "Every role needs an opening mark that is used for nothing else."
            )
        for left, right in product(self.control_strings, repeat=2):
            if len(left) < 2 or _ESCAPE in left:
                raise ValueError(f"{left!r} cannot be escaped.")
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (left != right and left in right):
                raise ValueError(
                    f"{left!r} and {right!r} can overlap, so texts would be ambiguous."
                )

    @property
    def openings(self) -> list[str]:
        """The control strings that begin a turn."""
        return [delims.opening for delims in (*self.marks.values(), self.naming)]

    @property
    def control_strings(self) -> list[str]:
        """All strings that must be escaped in a turn's text."""
        closings = (delims.closing for delims in (*self.marks.values(), self.naming))
        return sorted({*self.openings, *closings, *self._leads, *self.reserved} - {""})

    @property
    def _leads(self) -> list[str]:
        return [
            prefix
            for targets in self.transitions.values()
            for prefix in targets.values()
        ]


INSTRUCT_TEMPLATE = ChatTemplate(
    marks={
        "system": TurnDelimiters("<<SYS>>", "<</SYS>>"),
        "user": TurnDelimiters("[INST]", "[/INST]"),
        "assistant": TurnDelimiters("[REPLY]", "</s>", learn_text=True),
    },
    transitions={
        START_STATE: {"system": "<s>", "user": "<s>"},
        "system": {"user": ""},
        "user": {"assistant": ""},
        "assistant": {"user": "<s>"},
    },
    final=frozenset({"assistant"}),
)


def format_parts(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE, part_turns: int = 1000
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows in parts spanning ``part_turns`` turn numbers.

    Only the state machine's state crosses parts, so no task holds an unbounded conversation.
    Each part has ``segments`` (``text``, ``loss``), a count of turn order ``violations``, and the
    flags ``is_first``, ``is_last`` and ``is_complete`` (ends the conversation in a final state).
    Out-of-order turns count as violations but are still formatted.

    Null roles and texts are treated as empty, null turn numbers sort last, and null is a valid ID.
    Ties are broken by role, then text. Duplicate rows are kept. Other columns are ignored.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    part = call_function("div", turn_number, lit(part_turns))
    keyed_turns = turns.select(
        struct("conv_id", part.alias("part")).alias("key"),
        turn_number.alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    window = Window.partitionBy("key.conv_id").orderBy("key.part")
    states = (
        keyed_turns.groupBy("key")
        .agg(F.max(struct("turn", "role")).role.alias("exit"))
        .withColumn("entry", lag("exit").over(window))
        .withColumn("is_last", lead("exit").over(window).isNull())
    )
    parts = keyed_turns.groupBy("key").agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )

    def get_prefix(turn: Column, index: Column) -> Column:
        state = coalesce(get("turns", index - 1).role, "entry")
        return _transition(state, turn.role, template)

    segments = zip_with(
        "turns", "leads", lambda turn, prefix: _build_segments(turn, prefix, template)
    )
    return (
        parts.join(states, "key")
        .withColumn("leads", transform("turns", get_prefix))
        .select(
            "key.*",
            flatten(segments).alias("segments"),
            size(F.filter("leads", isnull)).cast("long").alias("violations"),
            col("entry").isNull().alias("is_first"),
            "is_last",
            (col("is_last") & col("exit").isin(*template.final)).alias("is_complete"),
        )
    )


def assemble_conversations(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation, for consumers that need the full ``text``."""
    is_single_part = col("is_first") & col("is_last")
    sorted_parts = sort_array(collect_list(struct("part", "segments")))
    merged = (
        parts.filter(~is_single_part)
        .groupBy("conv_id")
        .agg(
            flatten(sorted_parts.segments).alias("segments"),
            F.sum("violations").alias("violations"),
            bool_or("is_complete").alias("is_complete"),
        )
    )
    conversations = (
        parts.filter(is_single_part).select(merged.columns).unionByName(merged)
    )
    return conversations.withColumn("text", array_join("segments.text", ""))


def escape(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Double each backslash and insert one after the first character of each control string."""
    pattern = _alternation_pattern(_ESCAPE, *template.control_strings)
    return regexp_replace(text, f"(?s)(?={pattern}).", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse formatted text back into an array of (``role``, ``text``) turns."""
    roles = create_map(
        *(
            lit(value)
            for role, delims in template.marks.items()
            for value in (delims.opening, role)
        )
    )
    opening = _alternation_pattern(*template.openings)

    def parse_turn(turn: Column) -> Column:
        fields = split(turn, _alternation_pattern(*template.control_strings))
        first, second = (unescape(get(fields, index)) for index in (1, 2))
        role = try_element_at(roles, regexp_extract(turn, opening, 0))
        known_role_turn = struct(role.alias("role"), first.alias("text"))
        custom_role_turn = struct(first.alias("role"), second.alias("text"))
        return when(role.isNotNull(), known_role_turn).otherwise(custom_role_turn)

    turns = F.filter(
        split(text, f"(?={opening})"), lambda turn: turn.rlike(f"^{opening}")
    )
    return transform(turns, parse_turn)


def _transition(state: Column, role: Column, template: ChatTemplate) -> Column:
    """Return the prefix for the transition from ``state`` to ``role``, or null if it is invalid."""
    cases = (
        when(state.eqNullSafe(source) & (role == target), prefix)
        for source, targets in template.transitions.items()
        for target, prefix in targets.items()
    )
    return coalesce(*cases, lit(None).cast("string"))


def _build_segments(turn: Column, prefix: Column, template: ChatTemplate) -> Column:
    def emit(opening: Column, closing: str, delims: TurnDelimiters) -> Column:
        segments = (
            (concat_ws("", prefix, opening), False),
            (escape(turn.text, template), delims.learn_text),
            (lit(closing), delims.learn_closing),
        )
        return array(
            *(
                struct(text.alias("text"), lit(loss).alias("loss"))
                for text, loss in segments
            )
        )

    fallback = template.naming
    header = concat(
        lit(fallback.opening), escape(turn.role, template), lit(fallback.closing)
    )
    cases = (
        when(turn.role == role, emit(lit(delims.opening), delims.closing, delims))
        for role, delims in template.marks.items()
    )
    return F.filter(
        coalesce(*cases, emit(header, "", fallback)), lambda seg: seg.text != ""
    )


def _alternation_pattern(*strings: str) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"
