"""Read corpus tables and materialize intermediate results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct, to_json

from foliomart.operators.scratch import scratch_path
from foliomart.sources.raw import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory with all of its columns.

    Also lowers the session's Arrow batch size. By default Spark sends Python up to 64 MB per batch,
    and both sides retain buffers of that size with no benefit to these operators.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and clean up its shuffle files.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents.

    Rows with a null ``doc_id`` cannot be referenced and are dropped. For duplicate IDs, the row
    whose text sorts last is kept. Text is shuffled only if duplicates exist.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] in (None, 1):
        return docs
    window = Window.partitionBy("row.doc_id").orderBy(desc("row.text"), to_json("row"))
    rows = docs.select(struct("*").alias("row"))
    ranked = rows.withColumn("place", row_number().over(window))
    return ranked.filter("place = 1").select("row.*")
