"""URL filtering by host and path allow/block rules, implemented as a sort-merge range join.

Reversing the host labels turns ``blog.example.net`` into ``net.example.blog.``, so a domain and its
subdomains form an interval of keys with a common prefix. URLs and rules are sorted together, then
matched in a single pass that keeps a stack of the active nested intervals.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    reverse,
    sequence,
    split,
)

from foliomart.llm.ranges import KeyRanges
from foliomart.llm.urls import ascii_lower, url_host, url_path


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``) and may be of any
    size. A rule matches its host and all subdomains by path prefix. The longest rule takes
    precedence, with ties broken by the longer host, then ``block``. Unmatched URLs get ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A null rule path is treated as
    empty, and rules without a host or verdict are ignored. Duplicate pages are preserved, and
    other columns are ignored.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    # Salt the key so that the pages of one host can be split across partitions.
    salt = F.hex(F.hash("page_id", "path"))
    urls = urls.withColumn("key", concat(_reverse_host("host"), lit("./"), salt))
    ranges = KeyRanges(urls)

    rules = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    # "/" sorts immediately after ".", so it gives the interval's upper bound.
    start_key, end_key = (concat(_reverse_host("host"), lit(suffix)) for suffix in "./")
    intervals = rules.withColumn("key", start_key).withColumn(
        "range", explode(sequence(ranges.of(start_key), ranges.of(end_key)))
    )
    points = urls.withColumn("range", ranges.of(col("key")))
    merged = ranges.deal(points.unionByName(intervals, allowMissingColumns=True))
    template = merged.select(
        "page_id", "host", "path", col("verdict").alias("rule"), "verdict"
    )
    verdicts = merged.sortWithinPartitions("key").mapInArrow(
        _match_sorted_batches, template.schema
    )
    return verdicts.fillna({"verdict": default})


def _reverse_host(host: str) -> Column:
    return array_join(reverse(split(host, r"\.")), ".")


@dataclass
class _HostRules:
    """The path prefix rules for a single host."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != "block":
            self.verdicts[path] = verdict
        self.lengths.add(len(path))


def _match_longest_rule(
    active: Iterable[_HostRules], path: str
) -> tuple[str | None, str | None]:
    matches = (
        (host_rules.host + path[:length], host_rules.verdicts[path[:length]])
        for host_rules in active
        for length in host_rules.lengths
        if path[:length] in host_rules.verdicts
    )
    return max(matches, key=lambda rule: len(rule[0]), default=(None, None))


def _match_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stack: list[_HostRules] = []
    for batch in batches:
        matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches.append(_match_longest_rule(reversed(stack), path))
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host))
            stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        for index, name in enumerate(("rule", "verdict")):
            values = [match[index] for match in matches]
            urls = urls.append_column(name, pa.array(values, pa.string()))
        yield urls
