"""Plan checks: no Python in batch reports, no pair-building joins, pruned scans."""

import pytest

from funnelkit.operators.cleaning import column_medians, sessions_with_valid_start
from funnelkit.plans import reports as R
from funnelkit.sources.tables import read_raw
from tests.helpers import data_dir

BATCH_REPORTS = [
    R.funnel_stages, R.funnel_counts_wide, R.funnel_conversion_rates, R.segment_conversion_by_dimension,
    R.signup_conversion_device, R.user_behavior_fanout, R.early_sessions, R.activation_threshold_search,
    R.revenue_reconciliation, R.revenue_by_segment_device, R.quality_scorecard, R.clean_sessions,
    R.signup_cohort_funnel, R.stage_time_gaps, R.refund_rate_by_plan, R.activation_lift_by_segment,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", BATCH_REPORTS, ids=[r.__name__ for r in BATCH_REPORTS])
def test_no_python_or_pair_joins(spark, report):
    plan = plan_text(report(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(R.event_type_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<event_type:string>" in plan


def test_funnel_scans_events_once(spark):
    plan = plan_text(R.funnel_stages(spark, data_dir("sf0.001")))
    assert plan.count("app_events.parquet") == 1


@pytest.mark.parametrize("report", [R.stage_time_gaps, R.signup_cohort_funnel], ids=["gaps", "cohort"])
def test_stage_reports_read_three_event_columns(spark, report):
    plan = plan_text(report(spark, data_dir("sf0.001")))
    events = [line for line in plan.splitlines() if "app_events.parquet" in line and "ReadSchema" in line]
    assert events
    for line in events:
        assert "ReadSchema: struct<user_id:bigint,event_type:string,event_time:string>" in line


def test_session_medians_read_the_sessions_once(spark):
    medians = column_medians(sessions_with_valid_start(read_raw(spark, data_dir("sf0.001"), "app_sessions")),
                             ["session_duration_sec", "pages_viewed"])
    assert medians.collect()
    final = plan_text(medians).split("Initial Plan")[0]
    assert final.count("app_sessions.parquet") == 1
    assert "Reused" in final


@pytest.mark.parametrize("report", [R.funnel_stages_approx, R.approx_distinct_users_by_table], ids=["funnel", "tables"])
def test_estimates_count_events_before_any_dedup(spark, report):
    plan = plan_text(report(spark, data_dir("sf0.001")))
    events = [line for line in plan.splitlines() if "app_events.parquet" in line and "ReadSchema" in line]
    assert events
    assert all("event_id" not in line for line in events)
