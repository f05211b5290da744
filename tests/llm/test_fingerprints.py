from hypothesis import given
from hypothesis import strategies as st

from foliomart.llm.fingerprints import (
    _edit_distance,
    fingerprint,
    fingerprint_similarity,
)
from foliomart.operators.rows import create_literal_df
from tests.llm.texts import index_by_id, documents, generate_text


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    assert _edit_distance(left, right) == row[-1]


def test_similarity_reflects_content_overlap(spark):
    text = generate_text(1, 2000)
    long_text = generate_text(2, 200_000)
    variants = {
        "same": text,
        "shifted": "a new start " + text,
        "half": text[: len(text) // 2] + generate_text(3, 1000),
        "doubled": text + generate_text(4, 2000),
        "unrelated": generate_text(5, 2000),
        "other size": text[:500],
    }
    rows = [(name, text, variant) for name, variant in variants.items()]
    rows.append(
        ("new ending", long_text, long_text[:-200_000] + generate_text(6, 30_000))
    )
    pairs_df = create_literal_df(spark, rows, "name string, a string, b string")
    scores = dict(
        pairs_df.select(
            "name", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    )
    assert (
        scores["same"] == 1
        and scores["shifted"] > 0.95
        and 0.7 < scores["new ending"] < 1
    )
    assert 0.3 < scores["half"] < 0.7 and 0.3 < scores["doubled"] < 0.7
    assert scores["unrelated"] < 0.15 and scores["other size"] == 0


def test_handles_null_empty_and_repetitive_texts(spark):
    docs = documents(spark, enumerate([None, "", "é", "ab" * 100_000, "ab" * 100_000]))
    fingerprints_df = docs.withColumn("print", fingerprint("text")).selectExpr(
        "*", "string(NULL) nothing"
    )
    rows = index_by_id(
        fingerprints_df.withColumn("near", fingerprint_similarity("print", "nothing"))
    )
    assert rows[0].print == rows[1].print == "3::" != rows[2].print
    assert rows[3].print == rows[4].print and len(rows[3].print) < 20
    assert all(row.near is None for row in rows.values())
    assert documents(spark, []).select(fingerprint("text")).isEmpty()
