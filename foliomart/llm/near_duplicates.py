"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are collapsed to one representative. An LSH forest generates
candidate pairs among the representatives, and every match is verified on the full sets. Only
connectivity matters, so verification runs in two passes that keep the work linear in the size of a
duplicate group:

1. Compare each document with its nearest neighbour and with the centre of its oversized regions.
2. Check the pairs that could still merge two components: the remaining neighbours and, for
   oversized regions, candidates from an exact prefix filter. This guarantees that near-duplicates
   sharing a region of the forest end up in the same component.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    desc,
    explode,
    expr,
    first,
    row_number,
    size,
    struct,
)

from foliomart.llm.components import connected_components, relabel, canonicalize_pairs
from foliomart.llm.corpus import deduplicate_by_id, stored
from foliomart.llm.id_filter import filter_by_ids, exclude_by_ids
from foliomart.llm.lsh_forest import LshForest
from foliomart.llm.minhash import shingles, sketch
from foliomart.operators.joins import lookup_join


def near_duplicate_groups(
    docs: DataFrame,
    threshold_pct: int = 75,
    ngram_size: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Group documents whose word n-gram Jaccard similarity is at least ``threshold_pct`` percent.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (true for the document with that id). A text with fewer than
    ``ngram_size`` words is a single shingle; a null text or one with no words never matches. Rows
    with a null id are dropped, duplicate ids are deduplicated by keeping the maximum text, and
    other columns are ignored.
    """
    return _build_groups(
        deduplicate_by_id(docs.select("doc_id", "text")),
        threshold_pct,
        ngram_size,
        forest,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = 75,
    ngram_size: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return one row, with all columns, per document kept by :func:`near_duplicate_groups`."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _build_groups(docs, threshold_pct, ngram_size, forest)
        .filter("NOT kept")
        .select("doc_id")
    )
    return exclude_by_ids(docs, duplicate_ids)


def _build_groups(
    docs: DataFrame, threshold_pct: int, ngram_size: int, forest: LshForest
) -> DataFrame:
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketched = docs.select(
        "doc_id", sketch(docs.text, ngram_size, forest.hashes).alias("sketch")
    )
    sketches = stored(sketched.select("doc_id", "sketch.*"))
    by_digest = sketches.filter("size > 0").groupBy("digest")
    neighbours, oversized_regions = forest.search(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
        )
    )
    candidate_ids = neighbours.select(explode(array("a", "b"))).union(
        oversized_regions.select("doc_id")
    )
    candidates = filter_by_ids(docs, candidate_ids.toDF("doc_id").distinct())
    shingle_sets = stored(
        candidates.select("doc_id", shingles(col("text"), ngram_size).alias("shingles"))
    )

    initial_pairs = canonicalize_pairs(
        _find_nearest_neighbours(neighbours).union(
            _find_region_centres(oversized_regions)
        )
    )
    components = connected_components(
        _verify_candidate_pairs(initial_pairs, shingle_sets, threshold_pct)
    )

    unmerged_pairs = neighbours.filter("NOT is_crowded").selectExpr(
        "a", "b", "a AS of_a", "b AS of_b"
    )
    unmerged_pairs = (
        relabel(unmerged_pairs, components, "of_a", "of_b")
        .filter("of_a != of_b")
        .select("a", "b")
    )
    remaining_pairs = canonicalize_pairs(
        unmerged_pairs.union(
            _find_cross_group_candidates(
                oversized_regions, components, shingle_sets, threshold_pct
            )
        )
    )
    merge_edges = _verify_candidate_pairs(
        stored(remaining_pairs), shingle_sets, threshold_pct
    )
    merged = connected_components(relabel(merge_edges, components, "a", "b"))

    members = lookup_join(
        sketches, by_digest.agg(F.min("doc_id").alias("first")), ["digest"]
    )
    members = members.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(first, doc_id) AS component_id"
    )
    members = relabel(
        relabel(members, components, "component_id"), merged, "component_id"
    )
    return members.withColumn("kept", col("doc_id") == col("component_id"))


def _find_nearest_neighbours(neighbours: DataFrame) -> DataFrame:
    """Pair each document with the neighbour that has the greatest total common prefix length."""
    symmetric_pairs = neighbours.selectExpr("stack(2, a, b, b, a) AS (a, b)", "depth")
    return symmetric_pairs.groupBy("a").agg(F.max(struct("depth", "b")).b.alias("b"))


def _find_region_centres(oversized_regions: DataFrame) -> DataFrame:
    """Pair each document in an oversized region with the most central document of its regions.

    Centrality is the sum of a document's longest common prefix lengths across trees. Variants of
    one text often match the central document even when they do not match each other.
    """
    centrality = oversized_regions.groupBy("doc_id").agg(
        F.sum("depth").alias("typicality")
    )
    centres = (
        lookup_join(oversized_regions, centrality, ["doc_id"])
        .groupBy("region")
        .agg(F.max(struct("typicality", "doc_id")).alias("centre"))
    )
    with_centres = lookup_join(oversized_regions, centres, ["region"])
    return with_centres.groupBy("doc_id").agg(F.max("centre").doc_id).toDF("a", "b")


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    for side in "ab":
        pairs = lookup_join(pairs, shingle_sets.toDF(side, f"set_{side}"), [side])
    overlap = size(array_intersect("set_a", "set_b")).cast("long")
    total_size = size("set_a").cast("long") + size("set_b")
    return pairs.filter(
        (100 + threshold_pct) * overlap >= threshold_pct * total_size
    ).select("a", "b")


def _find_cross_group_candidates(
    oversized_regions: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
) -> DataFrame:
    """Return candidate pairs covering every cross-component match within an oversized region.

    A document probes only components that rank higher by size and then id, and is first joined only
    to their aggregated shingle set sizes. The dominant component therefore never probes, and
    outliers are not compared with it row by row.
    """
    members = relabel(
        oversized_regions.withColumn("group", col("doc_id")), components, "group"
    )
    region_flags = members.groupBy("region").agg(
        (F.min("group") != F.max("group")).alias("is_mixed")
    )
    members = lookup_join(members, region_flags, ["region"]).filter("is_mixed")
    component_sizes = components.groupBy(col("component_id").alias("group")).count()
    members = lookup_join(
        members.select("doc_id", "group").distinct(), component_sizes, ["group"]
    )
    members = stored(
        members.selectExpr("doc_id", "struct(coalesce(count, 1), group) AS weight")
    )
    if members.isEmpty():
        return members.selectExpr("doc_id AS a", "doc_id AS b")

    prefixes = stored(
        _select_prefix_shingles(members.join(shingle_sets, "doc_id"), threshold_pct)
    )
    prefix_stats = prefixes.groupBy("shingle", col("size").alias("other_size")).agg(
        F.max("reach").alias("best_reach"), F.max("weight").alias("best_weight")
    )
    probes = lookup_join(prefixes, prefix_stats, ["shingle"]).filter(
        "weight < best_weight AND size <= best_reach AND other_size <= reach"
    )
    other_prefixes = prefixes.withColumnsRenamed(
        {name: f"other_{name}" for name in ("doc_id", "size", "reach", "weight")}
    )
    candidates = lookup_join(probes, other_prefixes, ["shingle", "other_size"])
    candidates = candidates.filter("weight < other_weight AND size <= other_reach")
    return candidates.selectExpr("doc_id AS a", "other_doc_id AS b")


def _select_prefix_shingles(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Select each shingle that could be the rarest one a document shares with a near-duplicate.

    The overlap is then limited to that shingle and more frequent ones, which gives an upper bound
    on the other document's set size. The bound is returned as ``reach``.
    """
    postings = shingle_sets.selectExpr(
        "doc_id",
        "weight",
        "CAST(size(shingles) AS long) AS size",
        "explode(shingles) AS shingle",
    )
    doc_frequencies = postings.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    return (
        lookup_join(postings, doc_frequencies, ["shingle"])
        .filter("count IS NOT NULL")
        .withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * overlap >= {threshold_pct} * size")
        .withColumn(
            "reach", expr(f"{100 + threshold_pct} * overlap DIV {threshold_pct} - size")
        )
        .select("shingle", "doc_id", "size", "reach", "weight")
    )
