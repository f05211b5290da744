"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from foliomart.llm.corpus import read_corpus, stored
from foliomart.llm.decontamination import split_into_completions, drop_contaminated
from foliomart.llm.mixing import document_sizes, resample_documents
from foliomart.llm.near_duplicates import drop_near_duplicates
from foliomart.llm.quality import drop_low_quality
from foliomart.llm.queries import QUALITY_THRESHOLD, quality_model, source_rates
from foliomart.llm.secrets import redact_secrets
from foliomart.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one document per near-duplicate cluster, choosing the smallest id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return drop_contaminated(
        docs, split_into_completions(read_corpus(spark, sf_dir, "benchmark"))
    )


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight; ``copy`` indexes a document's repeats."""
    return resample_documents(docs, source_rates(document_sizes(docs), col("size")))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", scrub_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    options = parser.parse_args()
    run(get_session(), options.data_dir).write.parquet(options.output)
