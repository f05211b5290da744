"""Credential detection and redaction using regex patterns and proximity matching.

A credential has up to three parts: an identifier, a secret and an endpoint. High-confidence
patterns are always reported. Low-confidence matches (a user name, a random-looking token or a
server address) are reported only if an interval join finds a complementary part nearby in the same
scope. Scopes never cross documents, so the join runs within each row and needs no shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

_COMPLEMENTS = {
    "identifier": ("secret",),
    "secret": ("identifier", "endpoint"),
    "endpoint": ("secret",),
}
# A blank line or a section heading such as "[staging]" begins a new scope.
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[^\[\]\n]+\][ \t\r]*\n)")
_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
# Only use after "://": matching stops at the next slash, so no text is scanned twice.
_USERINFO_REGEX = r"[^\s/@]+@"


@dataclass(frozen=True)
class _Pattern:
    """A regex compatible with both Python and RE2, and a predicate that validates its matches."""

    kind: str
    part: str
    is_certain: bool
    regex: str
    accepts: Callable[[re.Match], bool] = bool


def _looks_random(match: re.Match) -> bool:
    token = match[0]
    has_all_classes = all(
        re.search(regex, token) for regex in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_classes and 3 * len(
        re.findall("[a-z]+|[A-Z]+|[0-9]+", token)
    ) >= len(token)


_PATTERNS = (
    _Pattern(
        "assign",
        "secret",
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    _Pattern("access", "identifier", True, "AKIA[A-Z0-9]{16,}"),
    _Pattern("hex", "secret", True, "[0-9a-f]{24,}"),
    _Pattern(
        "user",
        "identifier",
        False,
        rf"(?i)(user(_?name)?|login|(client|account|key)_?id){_ASSIGNMENT_REGEX}[A-Za-z0-9@_.-]+",
    ),
    _Pattern(
        "pass",
        "secret",
        False,
        rf"""(?i)(passw(or)?d|pwd|\bpass){_ASSIGNMENT_REGEX}[^\s"',;]+""",
    ),
    _Pattern("userinfo", "secret", False, r"://[^\s/:@]*:[^\s/@]+@"),
    _Pattern("random", "secret", False, "[A-Za-z0-9+/_-]{20,}=*", _looks_random),
    _Pattern(
        "endpoint",
        "endpoint",
        False,
        rf"(?i)((postgres(ql)?|mysql|mongodb(\+srv)?|rediss?|amqps?|s?ftp|ssh|s3)://({_USERINFO_REGEX})?"
        rf"|https?://({_USERINFO_REGEX}|api\.)"
        rf"|(host(name)?|server|endpoint(_url)?){_ASSIGNMENT_REGEX}(https?://({_USERINFO_REGEX})?|[a-z0-9_.-]+@)?)"
        r"[a-z0-9.-]+(:[0-9]+)?",
    ),
)
CERTAIN_KINDS = tuple(pattern.kind for pattern in _PATTERNS if pattern.is_certain)


class _Span(NamedTuple):
    start: int
    pattern: int
    end: int


def find_secrets(
    docs: DataFrame, reach: int = 300, column: str = "secrets"
) -> DataFrame:
    """Add or replace ``column`` with the credential spans (``kind, start, end``) in ``text``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, and
    different kinds may overlap. Parts are linked if they are in the same scope and at most
    ``reach`` characters apart. A null text has no spans. Each row is scanned independently,
    regardless of length.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[] for _ in range(len(texts))]
        for row, _, spans in _scan_texts(texts, reach):
            rows[row] = [
                (_PATTERNS[span.pattern].kind, span.start, span.end) for span in spans
            ]
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(rows, pa.list_(span_type))

    return docs.withColumn(column, scan("text"))


def redact_secrets(
    docs: DataFrame, reach: int = 300, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the ``text`` spans found by :func:`find_secrets` with ``mask``, preserving nulls."""

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, text, spans in _scan_texts(texts, reach):
            segments, cursor = [], 0
            for span in spans:
                if span.start > cursor or not segments:
                    segments += text[cursor : span.start], mask
                cursor = max(cursor, span.end)
            redacted[row] = "".join(segments) + text[cursor:]
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    return docs.withColumn("text", redact("text"))


def _scan_texts(texts: pa.Array, reach: int) -> Iterator[tuple[int, str, list[_Span]]]:
    """Yield the index, text and spans of each row with findings, prefiltering in one RE2 pass."""
    prefilters = (p for p in _PATTERNS if p.is_certain or p.part != "secret")
    has_match = pc.match_substring_regex(
        texts, "|".join(f"({p.regex})" for p in prefilters)
    )
    for row in pc.indices_nonzero(has_match).to_pylist():
        text = texts[row].as_py()
        candidates = sorted(
            _Span(match.start(), pattern_index, match.end())
            for pattern_index, pattern in enumerate(_PATTERNS)
            for match in re.finditer(pattern.regex, text, re.ASCII)
            if pattern.accepts(match)
        )
        if spans := _link_candidates(candidates, text, reach):
            yield row, text, spans


def _link_candidates(candidates: Sequence[_Span], text: str, reach: int) -> list[_Span]:
    """Keep high-confidence candidates and those with a complementary part within ``reach``.

    Low-confidence candidates contained in a high-confidence span are dropped as redundant.
    """
    scope_bounds = [
        0,
        *(match.start() for match in _SCOPE_BREAK.finditer(text)),
        len(text),
    ]
    max_certain_end = _build_max_end_lookup(
        [span for span in candidates if _PATTERNS[span.pattern].is_certain]
    )
    max_end_by_part = {
        part: _build_max_end_lookup(
            [span for span in candidates if _PATTERNS[span.pattern].part == part]
        )
        for part in _COMPLEMENTS
    }

    def should_report(span: _Span) -> bool:
        pattern = _PATTERNS[span.pattern]
        if pattern.is_certain or max_certain_end(span.start) >= span.end:
            return pattern.is_certain
        scope = bisect_right(scope_bounds, span.start)
        low = max(span.start - reach, scope_bounds[scope - 1] + 1)
        high = min(span.end + reach, scope_bounds[scope])
        return any(
            max_end_by_part[part](high) >= low for part in _COMPLEMENTS[pattern.part]
        )

    return [span for span in candidates if should_report(span)]


def _build_max_end_lookup(spans: Sequence[_Span]) -> Callable[[int], int]:
    """Build an interval join lookup for the maximum end of spans starting at or before an offset.

    ``spans`` must be sorted by start.
    """
    starts = [span.start for span in spans]
    max_ends = list(accumulate((span.end for span in spans), max, initial=-1))
    return lambda offset: max_ends[bisect_right(starts, offset)]
