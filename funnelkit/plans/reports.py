"""One entry point per report: ``report(spark, data_dir) -> DataFrame``.

Each reads the raw exports of ``data_dir``, cleans what it needs and returns the
report as a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import (activation, behavior, charges, cleaning, cohorts, dashboard, funnel, journeys, payers, quality,
                                 retries, revenue, segments)
from funnelkit.plans.cleaned import CleanTables

# ---------------------------------------------------------------------------
# Profiling and audits of the raw exports


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    names = ("app_users", "app_events", "app_sessions", "app_payments", "session_import")
    return quality.row_counts({n: t.raw(n) for n in names})


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return quality.primary_key_audit({
        "app_users": (t.raw("app_users"), "user_id"),
        "app_events": (t.raw("app_events"), "event_id"),
        "app_sessions": (t.raw("app_sessions"), "session_id"),
        "app_payments": (t.raw("app_payments"), "payment_id"),
    })


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return quality.foreign_key_audit({
        "app_events": (t.raw("app_events"), "event_id"),
        "app_sessions": (t.raw("app_sessions"), "session_id"),
        "app_payments": (t.raw("app_payments"), "payment_id"),
    }, t.users)


def length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.length_audit(CleanTables(spark, data_dir).raw("app_events"), "event_type", 30, "event_id")


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_type_counts(CleanTables(spark, data_dir).raw("app_events"))


def event_type_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_type_list(CleanTables(spark, data_dir).raw("app_events"))


def distinct_users_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return quality.distinct_users_by_table({"users": t.users, "events": t.events, "payments": t.payments})


def approx_distinct_users_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    events = cleaning.valid_events(t.raw("app_events"))
    return quality.distinct_users_by_table({"users": t.users, "events": events, "payments": t.payments},
                                           approximate=True)


# ---------------------------------------------------------------------------
# Cleaning and quality


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).users


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).events


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).sessions


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).payments


def session_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.session_medians(CleanTables(spark, data_dir).raw("app_sessions"))


def approx_session_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_session_medians(CleanTables(spark, data_dir).raw("app_sessions"))


def users_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return quality.users_quality(t.raw("app_users"), t.users)


def events_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return quality.events_quality(t.raw("app_events"), t.events)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return quality.quality_scorecard({
        "users": quality.users_quality(t.raw("app_users"), t.users),
        "events": quality.events_quality(t.raw("app_events"), t.events),
    })


# ---------------------------------------------------------------------------
# Cohorts and funnel


def paid_users_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).paid_events


def paid_users_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).paid_ledger


def converted_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return cohorts.converted_flags(t.users, t.paid_events, t.paid_ledger)


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_stages(CleanTables(spark, data_dir).events)


def funnel_stages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_stages_approx(cleaning.valid_events(CleanTables(spark, data_dir).raw("app_events")))


def funnel_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_counts_wide(CleanTables(spark, data_dir).events)


def funnel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return funnel.funnel_conversion_rates(t.events, t.payments)


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return funnel.time_to_convert(t.events, t.payments)


def time_to_convert_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return funnel.time_to_convert_by_user(t.events, t.payments)


def stage_dropoff_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.stage_dropoff_ranking(funnel_stages(spark, data_dir))


def signup_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return funnel.signup_cohort_funnel(t.users, t.events)


def stage_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.stage_time_gaps(CleanTables(spark, data_dir).events)


def dropoff_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return revenue.dropoff_revenue_impact(funnel.funnel_stages(t.events), t.users, t.payments)


# ---------------------------------------------------------------------------
# Segments


def _segment(by: str):
    def report(spark: SparkSession, data_dir: str) -> DataFrame:
        t = CleanTables(spark, data_dir)
        return segments.segment_conversion(t.users, t.paid_events, by)

    report.__name__ = f"segment_conversion_{by}"
    report.__doc__ = f"Event-paid conversion and CAC proxy per {by} among clean users."
    return report


def _signup(by: str):
    def report(spark: SparkSession, data_dir: str) -> DataFrame:
        t = CleanTables(spark, data_dir)
        return segments.signup_conversion(t.users, t.events, t.paid_ledger, by)

    report.__name__ = f"signup_conversion_{by}"
    report.__doc__ = f"Users with a signup event, ledger-paid users and their ratio per {by}."
    return report


segment_conversion_device = _segment("device")
segment_conversion_traffic_source = _segment("traffic_source")
segment_conversion_country = _segment("country")
signup_conversion_device = _signup("device")
signup_conversion_traffic_source = _signup("traffic_source")
signup_conversion_country = _signup("country")


def segment_conversion_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return segments.segment_conversion_by_dimension(t.users, t.paid_events)


# ---------------------------------------------------------------------------
# Behaviour and activation


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.session_rollup(CleanTables(spark, data_dir).sessions)


def behavior_by_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return behavior.behavior_by_conversion(t.users, t.sessions, t.paid_events)


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return behavior.user_behavior(t.users, t.sessions, t.payments, t.paid_ledger)


def user_behavior_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return behavior.user_behavior(t.users, t.sessions, t.payments, t.paid_ledger, multiply_by_payments=True)


def engagement_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.engagement_conversion(user_behavior(spark, data_dir))


def engagement_conversion_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.engagement_conversion(user_behavior_fanout(spark, data_dir))


def early_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return activation.early_sessions(t.events, t.sessions)


def activation_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return activation.activation_lift(t.users, activation.early_sessions(t.events, t.sessions), t.paid_events)


def activation_lift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return activation.activation_lift_by_segment(
        t.users, activation.early_sessions(t.events, t.sessions), t.paid_events)


def activation_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return activation.activation_threshold_search(t.users, t.events, t.sessions, t.paid_events)


# ---------------------------------------------------------------------------
# Revenue


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return revenue.revenue_reconciliation(t.paid_events, t.paid_ledger, t.payments)


def payment_mismatch_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return revenue.payment_mismatch_users(t.paid_events, t.paid_ledger)


def payment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.payment_status_summary(CleanTables(spark, data_dir).payments)


def revenue_by_source_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return revenue.revenue_by_source_payments(t.payments, t.users)


def _revenue_segment(by: str):
    def report(spark: SparkSession, data_dir: str) -> DataFrame:
        t = CleanTables(spark, data_dir)
        return revenue.revenue_by_segment(t.payments, t.users, by)

    report.__name__ = f"revenue_by_segment_{by}"
    report.__doc__ = f"Successful payment revenue, distinct customers and mean ticket per {by}."
    return report


revenue_by_segment_traffic_source = _revenue_segment("traffic_source")
revenue_by_segment_device = _revenue_segment("device")
revenue_by_plan = _revenue_segment("plan_type")


def refund_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return revenue.refund_rate_by_plan(t.payments, t.users)


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return retries.payment_retry_recovery(t.events, t.users)


def payer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return payers.payer_cohort_retention(CleanTables(spark, data_dir).payments)


def charge_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return charges.charge_matching(t.events, t.payments)


def revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return payers.revenue_movement(CleanTables(spark, data_dir).payments)


# ---------------------------------------------------------------------------
# Paths, curves and drop-off by group


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return journeys.journey_paths(t.events, t.paid_ledger)


def conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return dashboard.conversion_curve(t.users, t.events, t.payments)


def dropoff_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CleanTables(spark, data_dir)
    return dashboard.dropoff_diagnosis(t.users, t.events)
