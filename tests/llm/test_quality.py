import zlib

import pytest
from pyspark.sql.functions import lit

from foliomart.llm.quality import fit_quality_model, drop_low_quality, score_quality
from foliomart.llm.queries import quality_scores
from foliomart.operators.rows import create_literal_df
from tests.llm.texts import index_by_id, documents, generate_text


def generate_corrupted_text(seed: int, num_words: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 150) if n % 4 else generate_corrupted_text(n, 150))
        for n in range(80)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(84)] + [
        (1, 1),
        (2, None),
        (None, 0),
    ]
    docs = documents(spark, [*rows, rows[5], (80, None), (81, ""), (None, "x")])
    return fit_quality_model(docs, labels(spark, label_rows), sample_docs=40)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir, sample):
    scores = index_by_id(quality_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    labeled_scores = [
        (scores[row["doc_id"]], row["quality"]) for row in sample("labels")
    ]
    held_out = [(row, label) for row, label in labeled_scores if row.held_out]
    assert sum(row.predicted == label for row, label in held_out) >= 0.97 * len(
        held_out
    )
    assert sum((row.score - label) ** 2 for row, label in held_out) <= 0.03 * len(
        held_out
    )


def test_scoring_uses_full_text_and_handles_null_and_empty_text(spark, model):
    texts = {
        1: generate_text(100, 200),
        2: generate_corrupted_text(101, 200),
        3: generate_text(102, 300) + generate_corrupted_text(103, 60_000),
        4: generate_corrupted_text(104, 300) + generate_text(105, 60_000),
        5: "",
        None: None,
    }
    docs = documents(spark, texts.items()).withColumn("score", lit("old"))
    scores = {
        n: round(row.score)
        for n, row in index_by_id(score_quality(docs, model)).items()
    }
    assert scores == {1: 1, 2: 0, 3: 0, 4: 1, 5: 0, None: 0}


def test_filter_preserves_duplicates_and_conflicting_columns(spark, model):
    clean_row = (1, generate_text(100, 200))
    docs = documents(
        spark, [clean_row, clean_row, (2, generate_corrupted_text(1, 99))]
    ).selectExpr("*", "7 score", "8 row")
    assert [tuple(row) for row in drop_low_quality(docs, model, 0.3).collect()] == [
        (*clean_row, 7, 8)
    ] * 2
    assert drop_low_quality(documents(spark, []), model, 0.3).isEmpty()


@pytest.mark.parametrize(
    "marks, expected", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, marks, expected):
    docs = documents(spark, [(1, "some text")])
    assert (
        score_quality(docs, fit_quality_model(docs, labels(spark, marks))).first().score
        == expected
    )


def test_fits_on_a_few_short_or_repetitive_examples(spark):
    docs = documents(spark, enumerate(["a", "b", "c" * 5000, "d" * 5000, "e f"]))
    model = fit_quality_model(docs, labels(spark, [(n, n % 2) for n in range(5)]))
    assert all(0 <= row.score <= 1 for row in score_quality(docs, model).collect())


def test_boilerplate_shared_by_both_classes_is_not_penalized(spark):
    footer = generate_text(999, 40)
    rows = [
        (
            n,
            f"{generate_text(n, 99) if n % 3 else generate_corrupted_text(n, 99)}\n{footer}",
        )
        for n in range(90)
    ]
    rows += [(n, f"{generate_text(n, 1)} " * 200) for n in range(90, 120, 3)]
    labels_df = labels(spark, [(n, int(n % 3 > 0)) for n, _ in rows])
    model = fit_quality_model(documents(spark, rows), labels_df)
    assert score_quality(documents(spark, [(1, footer)]), model).first().score > 0.9
