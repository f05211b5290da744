"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from foliomart.llm.chat import (
    INSTRUCT_TEMPLATE,
    TurnDelimiters,
    format_parts,
    parse_turns,
    assemble_conversations,
)
from foliomart.operators.rows import create_literal_df
from tests.llm.texts import index_by_id


def turns(spark, rows):
    return create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def format_and_parse_chats(turns_df, template=INSTRUCT_TEMPLATE, **options):
    conversations_df = assemble_conversations(
        format_parts(turns_df, template, **options)
    )
    return index_by_id(
        conversations_df.withColumn("turns", parse_turns(col("text"), template))
    )


def test_loss_mask_covers_only_assistant_replies(spark):
    roles = "system user assistant user assistant".split()
    turns_df = turns(spark, [(1, n, role, f"t{n}</s>") for n, role in enumerate(roles)])
    result = format_and_parse_chats(turns_df.selectExpr("*", "1 key", "2 segments"))[1]
    assert result.text == (
        r"<s><<SYS>>t0<\/s><</SYS>>[INST]t1<\/s>[/INST][REPLY]t2<\/s></s>"
        r"<s>[INST]t3<\/s>[/INST][REPLY]t4<\/s></s>"
    )
    assert [segment.text for segment in result.segments if segment.loss] == [
        r"t2<\/s>",
        r"t4<\/s>",
    ]
    assert (
        "Python"
        not in format_parts(turns_df)._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("part_turns", [1, 1000])
def test_state_machine_counts_turn_order_violations(spark, part_turns):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    expected = {
        "suaua": (0, True),
        "uau": (0, False),
        "aua": (1, True),
        "uuaa": (2, True),
        "uasua": (1, True),
        "uta": (2, True),
    }
    rows = [
        (n, t, role_names[r], "x")
        for n, roles in enumerate(expected)
        for t, r in enumerate(roles)
    ]
    result = format_and_parse_chats(turns(spark, rows), part_turns=part_turns)
    actual = [(row.violations, row.is_complete) for _, row in sorted(result.items())]
    assert actual == list(expected.values())


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT_TEMPLATE.control_strings,
        *"\\<[>]/\n$ é😀",
        "INST",
        "<\\",
        "\\\\",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        n: [
            (rng.choice([*INSTRUCT_TEMPLATE.marks, random_text()]), random_text())
            for _ in range(rng.randrange(1, 9))
        ]
        for n in range(300)
    }
    conversations[300] = [("user", "long [INST]\\ " * 50_000)]
    rows = [
        (n, t, *turn)
        for n, messages in conversations.items()
        for t, turn in enumerate(messages)
    ]
    result = format_and_parse_chats(turns(spark, rows), part_turns=3)
    assert {
        n: [tuple(turn) for turn in row.turns] for n, row in result.items()
    } == conversations


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (None, None, "user", "z"),
        (None, -1, None, None),
        *[(None, 2, "user", "b")] * 2,
    ]
    result = format_and_parse_chats(turns(spark, [*rows, (None, 2, "user", "a")]))
    assert result[None].turns == [("", ""), *(("user", x) for x in "abbz")]
    assert format_and_parse_chats(turns(spark, [])) == {}


def test_template_allows_loss_on_closing_delimiter_and_rejects_ambiguous_delimiters(
    spark,
):
    template = replace(
        INSTRUCT_TEMPLATE,
        marks={"assistant": TurnDelimiters("[A]", "[END]", True, True)},
    )
    result = format_and_parse_chats(
        turns(spark, [(1, 0, "assistant", "hi")]), template
    )[1]
    assert [segment.text for segment in result.segments if segment.loss] == [
        "hi",
        "[END]",
    ]
    for delimiters in (
        TurnDelimiters("[A]", "[A]"),
        TurnDelimiters("###", "[END]"),
        TurnDelimiters("[A]", "x"),
    ):
        with pytest.raises(ValueError):
            replace(INSTRUCT_TEMPLATE, marks={"user": delimiters})
