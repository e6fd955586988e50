"""Whole jobs: cleaning (idempotent rerun), session staging (rejects), stacked analysis."""

import os

from pyspark.sql import functions as F

from funnelkit.operators import cleaning
from funnelkit.plans import reports as R
from funnelkit.plans.analysis_job import analyze
from funnelkit.plans.cleaning_job import clean_tables
from funnelkit.plans.staging_job import stage_sessions
from funnelkit.sources.tables import read_clean, read_raw
from tests.helpers import assert_same_rows, data_dir, spark_rows


def test_cleaning_job_writes_clean_tables_and_reruns_the_same(spark, scratch):
    folder = data_dir("odd")
    first = spark_rows(clean_tables(spark, folder, scratch))
    second = spark_rows(clean_tables(spark, folder, scratch))
    assert_same_rows(first, second)
    assert_same_rows(first, spark_rows(R.quality_scorecard(spark, folder)))
    for name, cleaner, raw in (("users", cleaning.clean_users, "app_users"),
                               ("events", cleaning.clean_events, "app_events"),
                               ("sessions", cleaning.clean_sessions, "app_sessions"),
                               ("payments", cleaning.clean_payments, "app_payments")):
        written = read_clean(spark, scratch, name)
        assert_same_rows(spark_rows(written), spark_rows(cleaner(read_raw(spark, folder, raw))))


def test_cleaning_job_reads_csv_exports(spark, scratch):
    from funnelkit.sources.files import csv_sink

    folder = data_dir("sf0.001")
    for name in ("app_users", "app_events", "app_sessions", "app_payments"):
        csv_sink(read_raw(spark, folder, name), f"{scratch}/raw/{name}.csv")
    clean_tables(spark, f"{scratch}/raw", f"{scratch}/clean", raw_format="csv")
    written = read_clean(spark, f"{scratch}/clean", "payments")
    assert_same_rows(spark_rows(written), spark_rows(cleaning.clean_payments(read_raw(spark, folder, "app_payments"))))


def test_analysis_job_stacks_the_reports(spark, scratch):
    folder = data_dir("sf0.001")
    clean_tables(spark, folder, scratch)
    stacked = analyze(spark, scratch)
    got = {(r.report, r.key, r.metric): r.value for r in stacked.collect()}
    funnel = R.funnel_stages(spark, folder).collect()
    for row in funnel:
        assert got[("funnel", row.stage, "users")] == row.users
        assert got[("funnel", row.stage, "dropoff_pct")] == row.dropoff_pct
    rec = R.revenue_reconciliation(spark, folder).first()
    assert got[("revenue", None, "total_revenue")] == rec.total_revenue
    lift = R.activation_lift(spark, folder).first()
    assert got[("activation", None, "lift")] == lift.lift
    for row in R.segment_conversion_country(spark, folder).collect():
        assert got[("segment_country", row.country, "conv_rate")] == row.conv_rate
    assert {r[0] for r in got} == {"funnel", "segment_device", "segment_traffic_source", "segment_country",
                                   "behavior", "activation", "revenue", "revenue_by_source"}


def test_analysis_job_matches_reference_sql(spark, scratch):
    from funnelkit.plans.analysis_job import FUNNEL_ANALYSIS_JOB_SQL
    from tests.helpers import duck_rows

    folder = data_dir("odd")
    clean_tables(spark, folder, scratch)
    cols, expected = duck_rows(folder, FUNNEL_ANALYSIS_JOB_SQL)
    stacked = analyze(spark, scratch, scratch)
    assert stacked.columns == cols
    assert_same_rows(spark_rows(stacked), expected)


def test_analysis_job_builds_the_cohort_once(spark, scratch):
    clean_tables(spark, data_dir("sf0.001"), scratch)
    stacked = analyze(spark, scratch, scratch)
    plan = stacked._jdf.queryExecution().executedPlan().toString()
    # The clean events are read only for the funnel and the activation window,
    # never again to rebuild the cohort for each report.
    assert plan.count("paid_users_events.parquet") >= 5
    assert_same_rows(spark_rows(stacked), spark_rows(analyze(spark, scratch)))


def test_staging_job_rounds_and_rejects(spark, scratch):
    # Made-up staged rows covering each conversion rule.
    staged = spark.createDataFrame([
        ("1", "10", "2025-01-01 10:00:00", "2.5", "12.0"),
        ("2", "10", "2025-01-01T10:00:00", "3.5", " 4 "),
        ("3", "11", "2025-01-01", "2.7", ""),
        (" 4", None, "2025-01-02", "1e3", None),
        ("5", "12", "2025-01-02", "-1", "2"),
        ("6", "12", "2025-02-30", "5", "2"),
        ("7", "12", "2025-01-02", "abc", "2"),
        ("8", "12", "2025-01-02", "5", "NaN"),
        ("9", "x1", "2025-01-02", "5", "2"),
    ], "session_id string, user_id string, session_start string, session_duration_sec string, pages_viewed string")
    typed = {r.session_id: (r.user_id, r.session_duration_sec, r.pages_viewed) for r in
             stage_sessions(spark, staged, scratch).collect()}
    assert typed == {1: (10, 2, 12), 2: (10, 4, 4), 3: (11, 3, None), 4: (None, 1000, None), 5: (12, -1, 2)}
    rejects = spark.read.parquet(f"{scratch}/sessions_rejects.parquet")
    assert sorted(r.session_id for r in rejects.collect()) == ["6", "7", "8", "9"]
    assert os.path.isdir(f"{scratch}/sessions_staged.parquet")


def test_staging_job_on_the_import_table(spark, scratch):
    from funnelkit.plans.staging_job import SESSION_STAGING_JOB_SQL
    from tests.helpers import duck_rows

    folder = data_dir("odd")
    typed = stage_sessions(spark, read_raw(spark, folder, "session_import"), scratch)
    cols, expected = duck_rows(folder, SESSION_STAGING_JOB_SQL)
    assert typed.columns == cols
    assert_same_rows(spark_rows(typed), expected)
    rejects = spark.read.parquet(f"{scratch}/sessions_rejects.parquet")
    assert typed.count() + rejects.count() == read_raw(spark, folder, "session_import").count()
    assert typed.where(F.col("session_id").isNull()).count() == 0
