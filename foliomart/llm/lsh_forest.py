"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is the corpus sorted by one slice of the MinHash signatures, so the documents under any
node are adjacent. The trees are concatenated, range-partitioned evenly and scanned once. A very
large region simply spans several partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliomart.llm.corpus import get_shuffle_partitions, stored
from foliomart.llm.hashing import mix64

_CANDIDATES_SCHEMA = (
    StructType()
    .add("kind", "string")
    .add("doc_id", "long")
    .add("other", "long")
    .add("depth", "long")
    .add("is_crowded", "boolean")
    .add("path", "binary")
)


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of ``trees`` prefix trees, each keyed on ``max_depth`` hashes.

    Documents that match on a tree's first ``min_depth`` hashes form a region (an LSH bucket). Two
    documents with similarity *s* share a region with probability
    ``1 - (1 - s**min_depth) ** trees``, so the defaults miss five pairs in a million at 0.75.
    A region with more than ``leaf_size`` documents is *oversized* and is split on further hashes
    until its leaves fit that limit.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 8

    @property
    def hashes(self) -> int:
        """The number of hashes per signature."""
        return self.trees * self.max_depth

    def search(self, signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return neighbour pairs and oversized-region members for ``doc_id, signature`` rows.

        Neighbours ``(a, b)`` share a leaf. Their ``depth`` sums the common prefix lengths in those
        leaves, and ``is_crowded`` flags pairs that also share an oversized region. The second
        DataFrame has a row for each ``doc_id`` in an oversized ``region``, with the ``depth`` of
        its longest common prefix.
        """
        slice_bytes = 2 * self.max_depth
        path_exprs = (
            f"concat(X'{tree:04x}', substring(signature, {tree * slice_bytes + 1}, {slice_bytes}))"
            for tree in range(self.trees)
        )
        paths = signatures.selectExpr(
            f"explode(array({', '.join(path_exprs)})) AS path", "doc_id"
        )
        scanned = self._swept(
            paths.repartitionByRange(get_shuffle_partitions(paths), "path", "doc_id")
        )
        # Rescan each partition's first and last rows to recover matches across partition boundaries.
        boundary_rows = (
            scanned.where("kind = 'edge'").select("path", "doc_id").distinct()
        )
        candidates = scanned.unionByName(
            self._swept(boundary_rows.repartition(substring("path", 1, 2)))
        )
        neighbours = (
            candidates.where("kind = 'neighbour'")
            .groupBy(col("doc_id").alias("a"), col("other").alias("b"))
            .agg(
                F.sum("depth").alias("depth"), bool_or("is_crowded").alias("is_crowded")
            )
        )
        oversized_regions = candidates.where("kind = 'crowd'").selectExpr(
            "other AS region", "doc_id", "depth"
        )
        return stored(neighbours), oversized_regions

    def _swept(self, paths: DataFrame) -> DataFrame:
        scan = partial(
            _scan_partition, min_depth=self.min_depth, leaf_size=self.leaf_size
        )
        return stored(
            paths.sortWithinPartitions("path", "doc_id").mapInArrow(
                scan, _CANDIDATES_SCHEMA
            )
        )


def _scan_partition(
    batches: Iterator[pa.RecordBatch], min_depth: int, leaf_size: int
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_CANDIDATES_SCHEMA)
    for kind, columns in _generate_candidates(batches, min_depth, leaf_size):
        num_rows = len(columns["doc_id"])
        columns["kind"] = pa.repeat(kind, num_rows)
        arrays = [
            columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
        ]
        yield pa.record_batch(arrays, schema=schema)


def _generate_candidates(
    batches: Iterator[pa.RecordBatch], min_depth: int, leaf_size: int
) -> Iterator[tuple[str, dict]]:
    """Scan sorted rows in overlapping blocks so that each leaf is fully contained in one block."""
    head = tail = None
    for batch in batches:
        block = batch if tail is None else pa.concat_batches([tail, batch])
        if head is None or len(head) < leaf_size:
            head = block[:leaf_size]
        tail = block[max(len(block) - leaf_size, 0) :]
        ids = block["doc_id"].to_numpy()
        paths = np.frombuffer(b"".join(block["path"].to_numpy(False)), np.uint16)
        yield from _scan_block(paths.reshape(len(block), -1), ids, min_depth, leaf_size)
    if head is not None:
        boundary_rows = pa.concat_batches([head, tail])
        yield "edge", {"doc_id": boundary_rows["doc_id"], "path": boundary_rows["path"]}


def _scan_block(
    paths: np.ndarray, ids: np.ndarray, min_depth: int, leaf_size: int
) -> Iterator[tuple[str, dict]]:
    """Yield the neighbour pairs and oversized-region members in a block of sorted rows.

    A row's leaf is its shallowest node, starting at ``min_depth``, with at most ``leaf_size`` rows.
    The first element of each path is the tree index.
    """

    def common_prefix_depth(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.logical_and.accumulate(left == right, axis=1).sum(axis=1) - 1

    adjacent_depths = np.r_[-1, common_prefix_depth(paths[:-1], paths[1:]), -1]
    leaf_ends = np.zeros(len(ids), int)
    for depth in range(paths.shape[1] - 1, min_depth - 1, -1):
        bounds = np.flatnonzero(adjacent_depths < depth)
        sizes = np.diff(bounds)
        is_oversized = np.repeat(sizes > leaf_size, sizes)
        leaf_ends = np.where(is_oversized, leaf_ends, np.repeat(bounds[1:], sizes))

    remaining_in_leaf = leaf_ends - np.arange(len(ids))
    left_idx, gap = np.nonzero(remaining_in_leaf[:, None] > np.arange(1, leaf_size))
    right_idx = left_idx + gap + 1
    neighbours = {
        "doc_id": np.minimum(ids[left_idx], ids[right_idx]),
        "other": np.maximum(ids[left_idx], ids[right_idx]),
        "depth": common_prefix_depth(paths[left_idx], paths[right_idx]),
        "is_crowded": is_oversized[left_idx],
    }
    yield "neighbour", neighbours

    region_ids = np.zeros(is_oversized.sum(), np.uint64)
    for level_values in paths[is_oversized, : min_depth + 1].T:
        region_ids = mix64(region_ids + level_values + 1)
    max_depths = np.maximum(adjacent_depths[:-1], adjacent_depths[1:])[is_oversized]
    yield "crowd", {
        "doc_id": ids[is_oversized],
        "other": region_ids.view(np.int64),
        "depth": max_depths,
    }
