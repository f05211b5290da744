from foliomart.models import facts
from foliomart.operators import parallelism
from foliomart.plans import build
from foliomart.sources.tables import PartitionedTable, Partitioning
from tests.compare import assert_tables_equal

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
TIME_ZONE_CONF = "spark.sql.session.timeZone"


def test_facts_are_written_without_rebalance(warehouse, models, written):
    build.build(warehouse, tests=build.Testing.SKIP)
    for name in facts.SCHEMAS:
        assert "REBALANCE" not in written(f"/{name}/")
        assert_tables_equal(warehouse.release().table(name), models.table(name))


def test_partitioned_write_preserves_caller_session_config(spark):
    before = spark.conf.get(MAX_WRITERS_CONF)
    write_session = parallelism.prepare_partitioned_write(
        spark.range(10**10), "id"
    ).sparkSession
    assert write_session.conf.get(TIME_ZONE_CONF) == spark.conf.get(TIME_ZONE_CONF)
    assert (
        write_session.conf.get(MAX_WRITERS_CONF)
        != spark.conf.get(MAX_WRITERS_CONF)
        == before
    )


def test_task_can_write_more_partitions_than_max_concurrent_writers(
    spark, tmp_path, written
):
    df = spark.range(210, numPartitions=1).selectExpr(
        "int(nullif(id % 70, 0)) AS day", "id"
    )
    table = PartitionedTable(
        spark, str(tmp_path), "day INT, id BIGINT", Partitioning("day", "day")
    )
    table.overwrite(df, gather=False)
    assert "Exchange" not in written(str(tmp_path))
    assert_tables_equal(table.read(), df)
