"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    ``spark.checkpoint.dir`` takes precedence. Only local sessions fall back to a temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="foliomart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation when a plan reads them several times."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_sized(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so the planner has accurate size statistics.

    Spark estimates an aggregate to be as large as its input and would shuffle both sides of a join
    with it. Once written, it is broadcast if and only if it is below the session's threshold.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "sized")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
