"""Exactly-once streaming sinks: Parquet append and ``foreachBatch``.

A job stores its table and checkpoint in one ``target`` directory, because neither is valid without
the other. All state lives in the table rather than in Spark, so there is no watermark to drop late
rows and no state store that grows with the ledger.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function to ``read`` its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, trigger_interval: str) -> StreamingQuery:
        """Start a long-running query with a processing-time trigger, such as ``"1 minute"``."""
        return self.writer.trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def create_append_job(
    df: DataFrame, target: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Create a job that appends to Parquet. Spark's file sink log hides files of failed batches."""
    path = f"{target}/table"
    writer = (
        _checkpointed_writer(df, target)
        .format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    reader = df.sparkSession.read.schema(df.schema)
    return StreamJob(writer, lambda: reader.parquet(path).select(df.columns))


def create_foreach_batch_job(
    df: DataFrame,
    target: str,
    read_output: Callable[[], DataFrame],
    process_batch: Callable[[str, DataFrame], None],
) -> StreamJob:
    """Create a job that calls ``process_batch(step_id, batch_df)`` for each micro-batch.

    A replayed batch keeps its step ID.
    """
    writer = _checkpointed_writer(df, target).foreachBatch(
        lambda batch_df, batch_id: process_batch(f"batch-{batch_id:012d}", batch_df)
    )
    return StreamJob(writer, read_output)


def _checkpointed_writer(df: DataFrame, target: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{target}/checkpoint")
