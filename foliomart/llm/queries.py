"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from foliomart.llm import mixing
from foliomart.llm.corpus import read_corpus
from foliomart.llm.decontamination import split_into_completions, find_leaks
from foliomart.llm.near_duplicates import near_duplicate_groups
from foliomart.llm.page_text import extract_text
from foliomart.llm.quality import QualityModel, fit_quality_model, score_quality
from foliomart.llm.repeats import remove_duplicate_substrings
from foliomart.llm.secrets import CERTAIN_KINDS, find_secrets
from foliomart.llm.url_rules import apply_url_rules
from foliomart.operators.rows import create_literal_df

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the 20% holdout."""
    labels = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_corpus(spark, data_dir), labels)


def source_rates(docs: DataFrame, tokens: Column) -> DataFrame:
    """Compute sampling rates that preserve corpus size, with round-robin weights and a 3x cap."""
    sources = mixing.assign_weights_round_robin(
        mixing.source_sizes(docs, tokens), SOURCE_WEIGHTS
    )
    return mixing.with_best_seeds(mixing.compute_sampling_rates(sources), docs, tokens)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return score_quality(docs, quality_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates at 75% five-word shingle similarity and flag the documents to keep."""
    return near_duplicate_groups(read_corpus(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "template_lines")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List credentials per document as ``kind:start:end``; count and hash high-confidence ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    return find_secrets(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with its source's size and target."""
    sizes = mixing.document_sizes(read_corpus(spark, data_dir))
    return mixing.with_copy_counts(sizes, source_rates(sizes, col("size"))).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return per-document stats and a hash of what remains."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items."""
    items = split_into_completions(read_corpus(spark, data_dir, "benchmark"))
    doc_leaks = find_leaks(read_corpus(spark, data_dir).select("doc_id", "text"), items)
    return doc_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
