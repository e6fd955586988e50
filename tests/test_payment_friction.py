"""Hand-worked results: retries after failed payments, ledgers without amounts, restaged tables, streams of folder tables."""

import datetime as dt

from funnelkit import schemas
from funnelkit.operators import cleaning
from funnelkit.operators.retries import payment_retry_recovery
from funnelkit.plans import reports
from funnelkit.sources.catalog import table_restage
from funnelkit.sources.tables import read_raw
from funnelkit.streaming.events import events_stream_cleaning
from funnelkit.streaming.funnel import funnel_stages_stream
from funnelkit.streaming.payments import payment_status_stream
from funnelkit.streaming.users import users_incremental_merge
from tests.helpers import assert_same_rows, data_dir, spark_rows


def test_users_who_pay_after_a_failure(spark):
    at = lambda hour: dt.datetime(2025, 3, 9, hour)
    users = spark.createDataFrame([(i, "pro") for i in range(1, 6)] + [(6, "team"), (7, "basic")], "user_id long, plan_type string")
    events = spark.createDataFrame([
        (1, "payment_failed", at(1)), (1, "payment_failed", at(0)), (1, "payment_success", at(2)),
        (2, "payment_failed", at(1)), (2, "payment_success", at(5)),
        (3, "payment_failed", at(4)), (3, "payment_success", at(4)),
        (4, "payment_failed", at(4)), (5, "payment_success", at(1)),
        (6, "payment_failed", at(3)), (6, "payment_success", at(1)), (6, "payment_success", at(9)),
        (None, "payment_failed", at(1)), (99, "payment_failed", at(1)),
    ], "user_id long, event_type string, event_time timestamp_ntz")
    assert_same_rows(spark_rows(payment_retry_recovery(events, users)), [
        ("pro", 4, 1, 2, 1, 2 / 3, 3 * 3600.0, 3 * 3600.0), ("team", 1, 1, 0, 0, None, None, None)])


def test_streams_read_tables_stored_as_folders(spark, scratch):
    for name in ("app_events", "app_payments", "app_users"):
        read_raw(spark, data_dir("odd"), name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for stream, batch in ((events_stream_cleaning, reports.clean_events), (funnel_stages_stream, reports.funnel_stages),
                          (payment_status_stream, reports.payment_status_summary), (users_incremental_merge, reports.clean_users)):
        expected = spark_rows(batch(spark, scratch))
        for _ in range(2):  # the second run goes on where the first ended
            assert_same_rows(spark_rows(stream(spark, scratch)), expected)


def test_a_table_restaged_from_itself_keeps_its_rows(spark):
    spark.sql("drop table if exists restaged_here")
    spark.range(3).write.saveAsTable("restaged_here")
    table_restage(spark.table("restaged_here"), "restaged_here")
    assert sorted(spark_rows(spark.table("restaged_here"))) == [("0",), ("1",), ("2",)]
    spark.sql("drop table restaged_here")


def test_approximate_median_of_an_even_number_is_the_mean_of_the_middle(spark):
    rows = [(i, 1, "2025-01-01", float(v), 2.0) for i, v in enumerate((1, 4, 5, 9))]
    raw = spark.createDataFrame(rows, schemas.RAW_TABLES["app_sessions"])
    assert spark_rows(cleaning.approx_session_medians(raw)) == [(4, 4.5, 2.0)]


def test_event_dedup_needs_no_sort(spark):
    plan = reports.clean_events(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
