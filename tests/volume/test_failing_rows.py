from foliomart.quality.failing_rows import failing_rows
from tests.compare import collect_tuples


def count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_duplicate_detection_does_not_shuffle_valid_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    clients_df = session.range(5000).selectExpr(
        "CASE WHEN id < 2 THEN NULL WHEN id < 4 THEN 'twin' ELSE string(id) END AS client_key",
        "id",
    )
    failures_df = failing_rows(lambda name: clients_df, "dim_client").select(
        "id", "test", "bad_value"
    )
    assert sorted(collect_tuples(failures_df)) == [
        (0, "not_null", None),
        (1, "not_null", None),
        (2, "unique", "twin"),
        (3, "unique", "twin"),
    ]
    assert (
        0 < count_shuffled_rows(failures_df._jdf.queryExecution().executedPlan()) < 50
    )
