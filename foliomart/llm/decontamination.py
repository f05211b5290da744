"""Detect benchmark contamination in training text with BM25 retrieval and n-gram verification.

Questions and answers are indexed in chunks of at most 16 words. Documents are split into 32-word
passages with 50% overlap, so any quoted chunk falls entirely within one passage. Each passage is
used as a query, and each retrieved item is verified against the text around that passage.
"""

import pickle
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from foliomart.llm.bm25 import Bm25Index
from foliomart.llm.corpus import stored
from foliomart.llm.hashing import (
    batch_texts,
    hash_ngrams,
    hash_words,
    concat_ranges,
    build_translation_table,
)
from foliomart.operators.joins import lookup_join
from foliomart.operators.rows import union_all

_CHUNK_WORDS = 16
_TRANSLATION_TABLE = build_translation_table(
    bytes(range(33)) + string.punctuation.encode()
)
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, score: double, question: double, answer: double>>"
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a benchmark item as leaked.

    A passage must reach ``score``, a fraction of a chunk's BM25 score against itself. An item's
    words then match if they are in an n-gram of length ``ngram`` that also occurs in the text.
    Matches must cover the fraction ``overlap`` of the question or answer, and total at least
    ``words`` words or the whole item. A run of ``excerpt`` matched words is sufficient on its own.
    """

    score: float = 0.5
    ngram: int = 5
    overlap: float = 0.6
    words: int = 10
    excerpt: int = 13


def split_into_completions(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` in half by word count into ``question`` and ``answer``."""
    words = regexp_extract_all("text", lit(r"\S+"), 0)
    half = ceil(F.size(words) / 2).cast("int")
    return items.select(
        "item_id",
        array_join(F.slice(words, 1, half), " ").alias("question"),
        array_join(F.slice(words, half + 1, half), " ").alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add or replace ``leaks``, listing items (``item_id, question, answer``) found in ``text``.

    Each leak has the ``item_id``, its best ``score``, and the matched fractions of its ``question``
    and ``answer``. Matching ignores case and punctuation. Items are broadcast in index shards of
    about ``index_bytes`` of text, so the search needs no shuffle. Each additional shard costs one
    more scan of ``docs``, from which only the matches are materialized and joined back.

    Null texts are treated as empty and have no leaks. Items shorter than ``thresholds.ngram`` words
    are never reported. Items with the same ID, including null, are reported once.
    """
    indexes = _build_indexes(items, thresholds, index_bytes)
    with_leaks = docs.withColumn("leaks", _search(docs, next(indexes)))
    extra_leaks = [_find_leaks_by_digest(docs, benchmark) for benchmark in indexes]
    if not extra_leaks:
        return with_leaks
    by_digest = (
        union_all(extra_leaks)
        .groupBy("digest")
        .agg(collect_list("leaks").alias("more"))
    )
    rows = with_leaks.select(struct("*").alias("row"), _digest())
    leaks = _merge_leaks_by_item(
        concat("row.leaks", flatten(coalesce("more", F.array(F.array()))))
    )
    joined = lookup_join(rows, stored(by_digest), ["digest"])
    return joined.select(col("row").withField("leaks", leaks).alias("row")).select(
        "row.*"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop rows flagged by :func:`find_leaks` and return the rest unchanged."""
    with_leaks = find_leaks(
        docs.select(struct("*").alias("row"), "text"), items, thresholds
    )
    return with_leaks.where(F.size("leaks") == 0).select("row.*")


def _build_indexes(
    items: DataFrame, thresholds: LeakThresholds, index_bytes: int
) -> Iterator["_Benchmark"]:
    """Lazily build one index per shard of ``items``, always yielding at least one."""
    items = items.select(col("item_id").cast("long"), "question", "answer")
    size = (
        items.agg(F.sum(octet_length(concat_ws(" ", *items.columns)) + 1)).first()[0]
        or 0
    )
    num_shards = size // index_bytes + 1
    for shard in range(num_shards):
        df = items.where(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard
        ).distinct()
        yield _Benchmark(df.toArrow(), thresholds)


def _digest() -> Column:
    return sha2("text", 256).alias("digest")


def _find_leaks_by_digest(docs: DataFrame, benchmark: "_Benchmark") -> DataFrame:
    """Return the ``leaks`` of each distinct contaminated text, keyed by ``digest``."""
    with_leaks = docs.select(_digest(), _search(docs, benchmark).alias("leaks"))
    return stored(with_leaks.where(F.size("leaks") > 0).distinct())


def _merge_leaks_by_item(leaks: Column) -> Column:
    """Merge leaks with the same ``item_id`` across shards, keeping the maximum of each metric."""

    def merge_item(item_id: Column) -> Column:
        matches = F.filter(leaks, lambda leak: leak.item_id.eqNullSafe(item_id))
        best = (
            array_max(matches[name]).alias(name)
            for name in ("score", "question", "answer")
        )
        return struct(item_id.alias("item_id"), *best)

    return transform(array_sort(array_distinct(leaks.item_id)), merge_item)


def _search(docs: DataFrame, benchmark: "_Benchmark") -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(benchmark.packed())
    leak_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))

    @arrow_udf(_LEAKS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = pickle.loads(broadcast_index.value)
        for batch in batches:
            results = (index.leaks(texts) for texts in batch_texts(batch))
            yield pa.array([leaks for result in results for leaks in result], leak_type)

    return search("text")


def _tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of case-folded Unicode alphanumeric tokens, and each text's token offsets."""
    cleaned = pc.replace_substring_regex(
        pa.array(texts, pa.string()), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    lowered = pc.utf8_lower(cleaned).cast(pa.binary()).to_pylist()
    return hash_words(
        [text.replace("ß".encode(), b"ss") for text in lowered], _TRANSLATION_TABLE
    )


class _Benchmark:
    """A BM25 index over one shard of benchmark items, plus their n-grams for verification."""

    def __init__(self, items: pa.Table, thresholds: LeakThresholds):
        self._evidence = thresholds
        self._items, chunks, chunk_items = [], [], []
        rows = items.sort_by(
            [(name, "ascending") for name in items.column_names]
        ).to_pylist()
        parts = [
            (row[part] or "").encode()
            for row in rows
            for part in ("question", "answer")
        ]
        words, offsets = _tokenize(parts)
        for row_idx, row in enumerate(rows):
            start, middle, end = offsets[2 * row_idx : 2 * row_idx + 3]
            if end - start < thresholds.ngram:
                continue
            # Don't index a short question or answer on its own; it would match almost everywhere.
            splits = (
                [middle - start]
                if min(middle - start, end - middle) >= thresholds.words
                else []
            )
            for part in np.split(words[start:end], splits):
                chunks += np.array_split(part, -(-len(part) // _CHUNK_WORDS))
            chunk_items += [len(self._items)] * (len(chunks) - len(chunk_items))
            ngrams = hash_ngrams(words[start:end], thresholds.ngram)
            self._items.append((row["item_id"], ngrams, int(middle - start)))
        self._owners = np.array(chunk_items)
        self._index = (
            Bm25Index(chunks, granted=0.6 * thresholds.score) if chunks else None
        )

    def packed(self) -> bytes:
        """Serialize this object with its code, for executors without the package installed."""
        return cloudpickle.dumps(self)

    def leaks(self, texts: Sequence[bytes]) -> list[list[tuple]]:
        """Return the leaks in each text, one per item ID."""
        words, offsets = _tokenize(texts)
        results = [{} for _ in texts]
        for doc, passage_start, item_idx, score in self._retrieve(words, offsets):
            item_id, ngrams, _ = self._items[item_idx]
            margin = len(ngrams) + self._evidence.ngram
            start = max(passage_start - margin, offsets[doc])
            end = min(passage_start + 2 * _CHUNK_WORDS + margin, offsets[doc + 1])
            if overlaps := self._verify(item_idx, words[start:end]):
                metrics = (min(score, 1.0), *overlaps)
                results[doc][item_id] = tuple(
                    map(max, metrics, results[doc].get(item_id, metrics))
                )
        return [
            [(item_id, *metrics) for item_id, metrics in leaks.items()]
            for leaks in results
        ]

    def _retrieve(self, words: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """Return (text index, passage start, item index, score) for each hit, sorted by item."""
        if self._index is None:
            return []
        # Passage p consists of half-passages p - 1 and p of its text.
        lengths = np.diff(offsets)
        first_passages = np.r_[0, np.cumsum(lengths // _CHUNK_WORDS + 2)]
        halves = (
            concat_ranges(first_passages[:-1] * _CHUNK_WORDS, lengths) // _CHUNK_WORDS
        )
        terms = self._index.terms_of(words)
        halves = halves[terms >= 0]
        terms = terms[terms >= 0]
        queries = np.r_[halves, halves + 1], np.r_[terms, terms]
        hits = []
        for passages, chunks, scores in self._index.search(
            *queries, self._evidence.score
        ):
            docs = np.searchsorted(first_passages, passages, "right") - 1
            starts = (
                offsets[docs] + (passages - first_passages[docs] - 1) * _CHUNK_WORDS
            )
            hits += zip(
                *(
                    array.tolist()
                    for array in (docs, starts, self._owners[chunks], scores)
                )
            )
        return sorted(hits, key=lambda hit: hit[2])

    def _verify(self, item_idx: int, words: np.ndarray) -> tuple[float, float] | None:
        """Return question and answer overlap with ``words``, or None if below the thresholds."""
        thresholds, (_, ngrams, question_length) = self._evidence, self._items[item_idx]
        text_ngrams = set(hash_ngrams(words, thresholds.ngram).tolist())
        ngram_matches = [ngram in text_ngrams for ngram in ngrams.tolist()]
        if not any(ngram_matches):
            return None
        is_matched = np.convolve(ngram_matches, np.ones(thresholds.ngram)) > 0
        overlaps = tuple(
            float(part.sum() / max(len(part), 1))
            for part in np.split(is_matched, [question_length])
        )
        has_min_words = is_matched.sum() >= min(thresholds.words, len(is_matched))
        is_excerpt = b"\1" * thresholds.excerpt in is_matched.tobytes()
        return (
            overlaps
            if is_excerpt or (has_min_words and max(overlaps) >= thresholds.overlap)
            else None
        )
