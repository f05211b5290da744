import random
from itertools import combinations

import pytest

from foliomart.llm.components import connected_components
from foliomart.llm.lsh_forest import LshForest
from foliomart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from foliomart.llm.queries import near_duplicates
from foliomart.operators.rows import create_literal_df
from tests.llm.texts import index_by_id, documents, generate_text, words


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_clusters(texts: dict) -> dict:
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            b" ".join(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))
        } - {b""}

    shingles = {n: get_shingles(text) for n, text in texts.items()}
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 175 * len(shingles[a] & shingles[b])
        >= 75 * (len(shingles[a]) + len(shingles[b]))
    )
    return {
        n: (n, len(shingles[n]), root, n == root)
        for n, root in find_connected_components(shingles, edges).items()
    }


def collect_clusters(df) -> dict:
    return {doc_id: tuple(row) for doc_id, row in index_by_id(df).items()}


def build_edge_case_corpus() -> dict:
    """Build near-threshold variants, a near-duplicate chain, shared-prefix texts and other edge cases."""
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO",
        "É a",
        "é a",
        "x" * 40,
        "x" * 39 + "y",
    ]
    texts += ["a " * 9, "a " * 5, generate_text(1, 40_000), generate_text(1, 39_000)]
    texts += [
        generate_text(2, 79),
        generate_text(2, 104),
        generate_text(3, 78),
        generate_text(3, 104),
    ]
    for seed in range(200):
        variant = words(4, 120)[: rng.randrange(105, 121)]
        for word in words(seed, rng.randrange(1, 6)):
            variant[rng.randrange(len(variant))] = word
        texts.append(" ".join(variant))
    texts += [
        " ".join(words(5, 900)[start : start + 100]) for start in range(0, 800, 12)
    ]
    texts += [
        f"{generate_text(6, 20)} {generate_text(seed, seed % 9)}"
        for seed in range(1000, 1150)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_clusters(near_duplicates(spark, sample_dir)) == brute_force_clusters(
        sample_texts
    )


@pytest.mark.parametrize(
    "forest", [LshForest(), LshForest(min_depth=2, max_depth=2, leaf_size=1)]
)
def test_clusters_match_brute_force_even_with_oversized_lsh_buckets(spark, forest):
    texts = build_edge_case_corpus()
    result = near_duplicate_groups(documents(spark, texts.items()), forest=forest)
    assert collect_clusters(result) == brute_force_clusters(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 50)
    rows = [
        (2, text),
        (2, text),
        (3, text + " x"),
        (4, "a"),
        (4, "b"),
        (None, "c"),
        (5, None),
    ]
    docs = documents(spark, rows).selectExpr("'k' kept", "*", "'r' row")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(deduped_df.collect()) == [
        ("k", 2, text, "r"),
        ("k", 4, "b", "r"),
        ("k", 5, None, "r"),
    ]


def test_empty_input_has_no_clusters(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_connected_components_on_long_chain_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(300)] + [(999, n) for n in range(500, 999)]
    result = connected_components(create_literal_df(spark, edges, "a long, b long"))
    assert dict(result.collect()) == find_connected_components(
        {n for edge in edges for n in edge}, edges
    )
