"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus.

A full corpus index would not fit on one machine, so it is sharded by content. A window's *anchor*
is its minimizer, the lowest hash among its substrings of a given length, and a *phrase* is a run of
windows with the same anchor. Identical windows have the same anchor and so go to the same shard,
where a run-length Burrows-Wheeler index finds them.

As in prefix-free parsing (Boucher et al., 2019), the index is built over the dictionary of phrases:
later copies of a phrase are duplicates in full, and a phrase with a unique anchor can only match
itself. Phrases whose anchor is too frequent for one shard are reparsed with longer substrings.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct
from xxhash import xxh3_64_intdigest

from foliomart.llm.corpus import deduplicate_by_id, get_shuffle_partitions, stored
from foliomart.llm.hashing import (
    GOLDEN_GAMMA,
    batch_texts,
    uint64_windows,
    mix64,
    is_run_start,
    sorted_unique,
    concat_ranges,
)
from foliomart.llm.run_length_index import RunLengthIndex
from foliomart.operators.joins import lookup_join
from foliomart.operators.rows import union_all

_PHRASE_SCHEMA = "anchor long, digest long, doc_id long, start int, size int, origin int, echoes boolean"
_SPAN_SCHEMA = "doc_id long, start int, size int"
_PHRASES_PER_SHARD = 2000
_HASH_CHUNK_SIZE = 1 << 16


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, skew_threshold: int = 1000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring with an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset, and may overlap. Returns ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` (``start``, exclusive ``end``) and the remaining
    bytes as ``kept``, which may begin or end mid-character. Anchors with more than
    ``skew_threshold`` distinct phrases are split to bound memory; this does not change the result.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids are reduced to
    the row with the greatest text, and other columns are ignored.
    """
    if window < 8:
        raise ValueError("The window must be at least 8 bytes long.")
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("data"),
    )
    spans = _find_duplicate_spans(
        texts.withColumn("origin", lit(0)), window, skew_threshold
    )
    by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "size")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.join(by_doc, "doc_id", "left").mapInArrow(_remove_spans, schema)


def _find_duplicate_spans(
    segments: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Find duplicate spans, possibly overlapping, in ``data`` segments starting at ``origin``."""
    num_partitions = get_shuffle_partitions(segments)
    duplicates, dictionary = [], []
    for length in sorted({max(window // 3, 8), max(window * 9 // 10, 8), window}):
        sort_keys = "anchor", "digest", "doc_id", "start"
        phrases = stored(
            segments.mapInArrow(
                partial(_parse_phrase_batches, window=window, length=length),
                _PHRASE_SCHEMA,
            )
            .repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                _filter_candidate_phrases,
                "anchor long, doc_id long, start int, size int, origin int",
            )
        )
        duplicates.append(
            phrases.filter("anchor IS NULL").select("doc_id", "start", "size")
        )
        entries = stored(
            _with_phrase_bytes(phrases.filter("anchor IS NOT NULL"), segments)
        )
        hot_anchors = stored(
            entries.groupBy("anchor").count().filter(col("count") > skew_threshold)
        )
        if length == window or hot_anchors.isEmpty():
            dictionary.append(entries)
            break
        entries = lookup_join(entries, hot_anchors, ["anchor"])
        dictionary.append(entries.filter("count IS NULL").drop("count"))
        segments = entries.filter("count > 0").selectExpr(
            "doc_id", "data", "start AS origin"
        )
    shards = (
        union_all(dictionary)
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor")
    )
    matches = shards.mapInArrow(
        partial(_find_duplicate_windows, window=window), _SPAN_SCHEMA
    )
    return union_all([stored(matches), *duplicates])


def _parse_phrase_batches(
    batches: Iterator[pa.RecordBatch], window: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Parse segments into phrases and yield their metadata, without the phrase bytes."""
    for batch in batches:
        batch = batch.filter(pc.greater_equal(pc.binary_length(batch["data"]), window))
        doc_ids = batch["doc_id"].to_numpy()
        origins = batch["origin"].to_numpy()
        row_offset = 0
        for texts in batch_texts(batch["data"]):
            rows, offsets, sizes, anchors, digests, may_self_match = _extract_phrases(
                texts, window, length
            )
            rows += row_offset
            row_offset += len(texts)
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "digest": digests,
                    "doc_id": doc_ids[rows],
                    "start": (origins[rows] + offsets).astype(np.int32),
                    "size": sizes.astype(np.int32),
                    "origin": origins[rows],
                    "echoes": may_self_match,
                }
            )


def _extract_phrases(
    texts: Sequence[bytes], window: int, length: int
) -> tuple[np.ndarray, ...]:
    """Split texts into phrases of at most ``window`` windows each.

    Returns each phrase's text index, offset, size, anchor, digest and self-match flag (the
    ``echoes`` column). The flag is set if the bytes covered by all its windows recur later in the
    phrase. Only then can two of its own windows be equal.
    """
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    stops = bounds[1:] - window + 1
    run_starts, anchors = _find_anchor_runs(data, window, length)
    edges = sorted_unique(np.r_[run_starts, bounds, stops])
    starts, window_counts = edges[:-1], np.diff(edges)
    rows = np.searchsorted(bounds, starts, "right") - 1
    counts = -(-window_counts // window) * (starts < stops[rows])
    runs = np.repeat(np.arange(len(counts)), counts)
    run_offsets = concat_ranges(0, counts) * window
    rows, starts = rows[runs], starts[runs] + run_offsets
    sizes = np.minimum(window_counts[runs] - run_offsets, window) + window - 1
    phrases = [
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
    digests = np.fromiter(map(xxh3_64_intdigest, phrases), np.uint64).view(np.int64)
    may_self_match = (
        np.array([p.rfind(p[-window:window]) for p in phrases]) > sizes - window
    )
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return rows, starts - bounds[rows], sizes, anchors, digests, may_self_match


def _find_anchor_runs(
    data: bytes, window: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows that share an anchor."""
    run_starts, anchors = [], []
    for offset in range(0, len(data) - window + 1, _HASH_CHUNK_SIZE):
        chunk = data[offset : offset + _HASH_CHUNK_SIZE + window - 1]
        hashes = mix64(uint64_windows(chunk)[:-8].copy())
        width = 8
        while width < length:
            step = min(width, length - width)
            hashes = (hashes[:-step] ^ hashes[:-step] >> 29) * GOLDEN_GAMMA + hashes[
                step:
            ]
            width += step
        min_hashes = hashes.view(np.int64)
        while width < window:
            step = min(width - length + 1, window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        local_starts = np.flatnonzero(is_run_start(min_hashes))
        run_starts.append(local_starts + offset)
        anchors.append(min_hashes[local_starts])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    is_new_anchor = is_run_start(anchors)
    return run_starts[is_new_anchor], anchors[is_new_anchor]


def _filter_candidate_phrases(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter sorted phrases to index candidates and duplicates; duplicates get a null anchor.

    A batch's first and last anchors may span other batches, so their phrases are always indexed.
    """
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        is_new_anchor = is_run_start(anchors)
        is_first = is_new_anchor | is_run_start(batch["digest"].to_numpy())
        groups = np.cumsum(is_new_anchor) - 1
        is_shared_anchor = np.bincount(groups[is_first]) > 1
        is_shared_anchor[[0, -1]] = True
        marked = batch.set_column(0, "anchor", pa.array(anchors, mask=~is_first))
        keep_mask = (
            is_shared_anchor[groups] | ~is_first | batch["echoes"].to_numpy(False)
        )
        yield marked.drop_columns(["digest", "echoes"]).filter(keep_mask)


def _with_phrase_bytes(phrases: DataFrame, segments: DataFrame) -> DataFrame:
    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 64):
                yield slice_phrases(batch.slice(row, 64))

    def slice_phrases(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["data"].to_pylist()
        rows = pc.list_parent_indices(batch["wanted"])
        anchors, starts, sizes = batch["wanted"].flatten().flatten()
        offsets = pc.subtract(starts, batch["origin"].take(rows))
        slices = zip(*(column.to_numpy().tolist() for column in (rows, offsets, sizes)))
        data = pa.array(
            texts[row][offset : offset + size] for row, offset, size in slices
        )
        ids = batch["doc_id"].take(rows)
        return pa.record_batch(
            {"anchor": anchors, "doc_id": ids, "start": starts, "data": data}
        )

    spans = collect_list(struct("anchor", "start", "size")).alias("wanted")
    joined = segments.join(
        phrases.groupBy("doc_id", "origin").agg(spans), ["doc_id", "origin"]
    )
    return joined.mapInArrow(
        extract_bytes, "anchor long, doc_id long, start int, data binary"
    )


def _shard_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup phrases sorted by anchor into small batches, keeping each anchor in one batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        bounds = sorted_unique(np.searchsorted(anchors, anchors[::_PHRASES_PER_SHARD]))
        yield from (batch[start:end] for start, end in pairwise(bounds))
        pending = [batch[bounds[-1] :]]
    yield from pending


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard in corpus order and yield a span for each run of duplicate windows."""
    for shard in _shard_by_anchor(batches):
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        phrase_ids, offsets = RunLengthIndex(
            shard["data"].to_pylist(), window
        ).later_occurrences()
        run_starts = np.flatnonzero(
            is_run_start(phrase_ids) | is_run_start(offsets - np.arange(len(offsets)))
        )
        starts = shard["start"].to_numpy()[phrase_ids[run_starts]] + offsets[run_starts]
        sizes = np.diff(run_starts, append=len(offsets)) + window - 1
        doc_ids = shard["doc_id"].take(phrase_ids[run_starts])
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts.astype(np.int32),
                "size": sizes.astype(np.int32),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's spans and remove them from its bytes."""
    for batch in batches:
        row_offset = 0
        for texts in batch_texts(batch["data"]):
            rows = batch.slice(row_offset, len(texts))
            row_offset += len(texts)
            # Leave a one-byte gap after each text so that spans of different texts never merge.
            bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
            starts, sizes = (
                field.to_numpy() for field in rows["spans"].flatten().flatten()
            )
            starts = starts + bounds[pc.list_parent_indices(rows["spans"]).to_numpy()]
            starts, ends = np.sort(starts), np.sort(starts + sizes)
            is_gap = starts[1:] > ends[:-1]
            starts = np.r_[starts[:1], starts[1:][is_gap]]
            ends = np.r_[ends[:-1][is_gap], ends[-1:]]
            text_indices = np.searchsorted(bounds, starts, "right") - 1
            span_bounds = np.stack([starts, ends], axis=1) - bounds[text_indices, None]
            list_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
            deduplicated = [
                _bytes_outside_spans(text, span_bounds[first:last].ravel().tolist())
                for text, (first, last) in zip(texts, pairwise(list_offsets))
            ]
            spans = pa.StructArray.from_arrays(list(span_bounds.T), ["start", "end"])
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": np.diff(bounds) - 1,
                    "spans": pa.ListArray.from_arrays(list_offsets, spans),
                    "kept": deduplicated,
                }
            )


def _bytes_outside_spans(text: bytes, span_bounds: Sequence[int]) -> bytes:
    bounds = [0, *span_bounds, len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
