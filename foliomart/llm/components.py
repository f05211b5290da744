"""Distributed connected components for graphs too large for a single machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from foliomart.llm.corpus import stored
from foliomart.operators.joins import lookup_join

# A star needs the same minimum node for two iterations to contract. Chains benefit from reordering.
_ITERATIONS_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in edges ``(a, b)`` with its smallest reachable ID as ``component_id``.

    Each iteration maps every node to the minimum of its neighbourhood in hash order and merges
    nodes with the same label. A clique takes one iteration, a star two and a chain O(log n).
    A hub's neighbours are aggregated before the shuffle, and each iteration is materialized.
    """
    edges = stored(edges.select("a", "b"))
    labels = edges.select(
        col("a").alias("doc_id"), col("b").alias("component_id")
    ).limit(0)
    for iteration in count():
        if edges.isEmpty():
            break
        seed = lit(iteration // _ITERATIONS_PER_ORDERING)
        min_node = least(
            *(struct(xxhash64(node, seed), col(node).alias("id")) for node in "ab")
        )
        mapping = stored(
            edges.select(
                explode(array("a", "b")).alias("doc_id"), min_node.alias("lowest")
            )
            .groupBy("doc_id")
            .agg(F.min("lowest").id.alias("component_id"))
        )
        labels = relabel(labels, mapping, "component_id") if iteration else mapping
        edges = stored(canonicalize_pairs(relabel(edges, mapping, "a", "b")))
    min_ids = (
        labels.groupBy("component_id")
        .agg(F.min("doc_id"))
        .toDF("doc_id", "component_id")
    )
    return stored(relabel(labels, min_ids, "component_id")) if iteration else labels


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace IDs in ``columns`` with their ``component_id``, leaving unmatched IDs unchanged."""
    for column in columns:
        mapping = labels.select(
            col("doc_id").alias(column), col("component_id").alias("label")
        )
        df = lookup_join(df, mapping, [column])
        df = df.withColumn(column, coalesce("label", column)).drop("label")
    return df


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``a < b``, dropping self-pairs and duplicates."""
    ordered = pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a < b").distinct()
