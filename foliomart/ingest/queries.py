"""Landing jobs over a directory of input tables. Output defaults to shared scratch storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from foliomart.functions.times import in_time_range
from foliomart.ingest import documents, inventory, ledger, rebase
from foliomart.operators.parallelism import run_concurrently
from foliomart.operators.rows import keep, union_all
from foliomart.operators.scratch import scratch_path
from foliomart.quality.payload_gates import check_fx
from foliomart.sources.raw import open_tables, read_table
from foliomart.sources.schemas import (
    CLIENTS,
    FEED_TABLES,
    FX_RATES,
    INSTRUMENTS,
    LEDGER,
    LEDGER_LINES,
)


def fx_payload_rebase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates from all valid FX responses, rebased to USD."""
    accepted = keep(check_fx(read_table(spark, data_dir, FX_RATES)), col("passed"))
    return rebase.rebased_rates(rebase.rebase_to_usd(accepted))


def landing_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ledger and feed file in the landing zone and whether its load is pending."""
    tables = open_tables(spark, data_dir)
    listings = {
        "ledger": inventory.list_ledger_files(tables(LEDGER_LINES), tables(LEDGER)),
        **{
            feed: inventory.list_document_files(tables(name))
            for feed, name in FEED_TABLES.items()
        },
    }
    return union_all(
        df.select(lit(feed).alias("feed"), "*") for feed, df in listings.items()
    )


def ledger_csv_landing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish validated ledger batches as CSV files and return their contents."""
    tables = open_tables(spark, data_dir)
    target = target or scratch_path(spark, "ledger-batches")
    ledger.publish_batches(
        tables(LEDGER_LINES), tables(CLIENTS), tables(INSTRUMENTS), target
    )
    return ledger.read_batches(spark, target)


def market_document_landing(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    second_run_from: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Land all feed responses in two runs and return metadata for each path's final document."""
    target = target or scratch_path(spark, "landing")

    def land_feed(feed: str) -> DataFrame:
        responses = read_table(spark, data_dir, FEED_TABLES[feed])
        table = documents.get_landing_table(spark, target, feed)
        for period in ((None, second_run_from), (second_run_from, None)):
            documents.land_responses(
                responses.filter(in_time_range("loaded_at", *period)), table
            )
        return table.read().withColumn("feed", lit(feed))

    size = octet_length("raw").cast("long").alias("size_bytes")
    return union_all(run_concurrently(spark, land_feed, FEED_TABLES)).select(
        "feed", "file_name", "logical_date", "loaded_at", size, "content_md5"
    )
