"""Tests for benchmark decontamination. The benchmark items built here are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from foliomart.llm.bm25 import Bm25Index
from foliomart.llm.decontamination import (
    split_into_completions,
    drop_contaminated,
    find_leaks,
)
from foliomart.llm.queries import benchmark_leaks
from foliomart.operators.rows import create_literal_df
from tests.llm.texts import index_by_id, documents, generate_text


def items(spark, rows):
    return create_literal_df(
        spark, rows, "item_id long, question string, answer string"
    )


@pytest.mark.parametrize("granted", [0, 0.3, 0.9, 2])
@pytest.mark.parametrize(
    "block_size, threshold", [(1, 0.5), (4, 0.3), (16, 0.6), (1000, 0.45)]
)
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold, granted):
    rng = np.random.default_rng(1)
    entries = [rng.zipf(1.4, rng.integers(3, 20)).astype(np.uint64) for _ in range(150)]
    queries = rng.zipf(1.4, (200, 25)).astype(np.uint64)
    doc_freqs = Counter(word for words in entries for word in set(words))
    avg_length = np.mean([len(words) for words in entries])
    expected = {}
    for entry, words in enumerate(entries):
        weights = {
            word: math.log(1 + (150 - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
            * (count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(words) / avg_length)))
            for word, count in Counter(words).items()
        }
        for query, query_words in enumerate(queries):
            score = sum(weights.get(word, 0) for word in set(query_words)) / sum(
                weights.values()
            )
            if score >= threshold:
                expected[query, entry] = score

    index = Bm25Index(entries, block_size, granted=granted)
    terms = index.terms_of(queries.ravel())
    query_ids = np.repeat(np.arange(200), 25)
    hit_batches = index.search(query_ids[terms >= 0], terms[terms >= 0], threshold)
    scores = {
        (query, entry): score
        for hits in hit_batches
        for query, entry, score in zip(*hits)
    }
    assert expected and scores == pytest.approx(expected)


def test_sample_leaks_match_normalized_substring_search(
    spark, sample_dir, sample, sample_texts
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    benchmark = {row["item_id"]: normalize(row["text"]) for row in sample("benchmark")}
    result = index_by_id(benchmark_leaks(spark, sample_dir))
    for doc_id, text in zip(sample_texts, map(normalize, sample_texts.values())):
        expected_ids = [
            item_id for item_id, item_text in benchmark.items() if item_text in text
        ]
        assert [leak.item_id for leak in result[doc_id].leaks] == expected_ids
        assert result[doc_id].contaminated == bool(expected_ids)


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000])
def test_detects_leaks_at_any_offset_and_ignores_reordered_words(spark, index_bytes):
    rows = [(n, generate_text(n, 25), generate_text(100 + n, 15)) for n in range(30)]
    rows += [
        rows[0],
        (50, generate_text(50, 300), "B"),
        (None, generate_text(51, 7), None),
        (52, "ba ce", ""),
    ]
    question, answer = rows[0][1:]
    expected = {
        f"{generate_text(200, n)} {question} {answer} x": [(0, 1, 1)] for n in range(70)
    } | {
        f"{generate_text(201, 80_000)} {question}": [(0, 1, 0)],
        f"«{answer.upper().replace(' ', '—')}»": [(0, 0, 1)],
        " ".join(reversed(question.split())): [],
        " ".join([*question.split()[-10:], *answer.split()[:6]]): [(0, 0.4, 0.4)],
        " ".join(question.split()[:8]): [],
        generate_text(50, 300): [(50, 1, 0)],
        generate_text(51, 7): [(None, 1, 0)],
        "ba ce": [],
        "": [],
        None: [],
    }
    docs = documents(spark, enumerate(expected)).selectExpr("*", "1 leaks")
    result = find_leaks(
        docs, items(spark, [*rows, (53, None, None)]), index_bytes=index_bytes
    )
    assert {
        row.text: [(leak.item_id, leak.question, leak.answer) for leak in row.leaks]
        for row in result.collect()
    } == expected


@pytest.mark.parametrize("index_bytes", [1 << 20, 800])
def test_merges_leaks_by_item_id_across_index_shards(spark, index_bytes):
    rows = [(7, generate_text(n, 12), generate_text(100 + n, 12)) for n in range(12)]
    text = " ".join(row[1 + n % 2] for n, row in enumerate(rows[:5]))
    docs = documents(spark, [(1, text), (1, text), (2, None)]).selectExpr(
        "*", "3 digest", "4 row"
    )
    result = find_leaks(docs, items(spark, rows), index_bytes=index_bytes)
    assert result.columns == [*docs.columns, "leaks"]
    leaks_df = result.selectExpr(
        "doc_id", "leaks.item_id", "leaks.question", "leaks.answer", "digest"
    )
    assert sorted(leaks_df.collect()) == [(1, [7], [1], [1], 3)] * 2 + [
        (2, [], [], [], 3)
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    benchmark_df = create_literal_df(
        spark, enumerate([generate_text(1, 30), None, ""]), "item_id long, text string"
    )
    rows = [(1, generate_text(1, 40)), (None, "clean"), (None, "clean")]
    docs = documents(spark, rows).selectExpr("*", "7 leaks")
    assert (
        drop_contaminated(docs, split_into_completions(benchmark_df)).collect()
        == [(None, "clean", 7)] * 2
    )
    assert drop_contaminated(docs, items(spark, [])).count() == 3
    assert drop_contaminated(
        documents(spark, []), split_into_completions(benchmark_df)
    ).isEmpty()
