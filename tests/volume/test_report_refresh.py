from foliomart.plans.queries import report_refresh


def test_report_refresh_avoids_rebalance_and_sort_merge_join(spark, data_dir, written):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    row_counts = {
        row.dataset: row.row_count
        for row in report_refresh(session, data_dir).collect()
    }
    assert len(row_counts) == 13 and row_counts["holdings_table"] == 1
    assert "REBALANCE" not in written("/analytics/")
    assert "SortMergeJoin" not in written("/fact_daily_portfolio_summary/")
