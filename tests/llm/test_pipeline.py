import pytest

from corpus_pipeline import STAGES
from foliomart.llm.corpus import read_corpus, stored
from foliomart.llm.queries import benchmark_leaks
from foliomart.operators.rows import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_preserves_clean_text(
    spark, sample_dir, sample, sample_texts
):
    leaks = benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    clean_ids = {row["doc_id"] for row in sample("labels") if row["quality"]} - {
        row[0] for row in leaks
    }
    a, b, c, d = [
        sample_texts[n] for n in sorted(clean_ids) if len(sample_texts[n]) > 3000
    ][:4]
    # The corrupted text and the password are synthetic.
    texts = {
        1: a,
        2: b.upper().replace(" ", "!! "),
        3: None,
        4: "",
        5: a + " more",
        6: f"{b} {sample('benchmark')[0]['text']}",
        7: c + " password=made-up",
        8: d * 100,
    }
    rows = [
        (n, text, None, None, None) for n, text in [*texts.items(), (1, a), (None, c)]
    ]
    docs = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    docs = docs.selectExpr("*", "1 score", "2 kept", "3 leaks", "4 row")
    columns, ids_by_stage = docs.columns, []
    for _, stage in STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, sample_dir))
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 5, 6, 7, 8],
        [1, 6, 7, 8],
        [1, 7, 8],
        [1, 7, 8],
        [1, 7, 8],
    ]
    redacted_row = docs.filter("doc_id = 7").first()
    assert (redacted_row.text, redacted_row.n_chars) == (c + " [REDACTED]", len(c) + 11)


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_empty_input(spark, sample_dir, name, stage):
    empty_df = stored(read_corpus(spark, sample_dir).limit(0))
    assert stored(stage(spark, empty_df, sample_dir)).isEmpty()
