"""The analysis job: clean tables in, every report stacked in one long result.

Rows are (report, key, metric, value) with the value as double and NULLs kept.
All reports share one event-paid cohort.  Given a work folder, the cohort is
written there once and every report reads that table; without one, the reports
share a single cohort plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators import activation, behavior, funnel, revenue, segments
from funnelkit.plans.cleaned import CleanTables
from funnelkit.plans.cleaning_job import published_clean_tables
from funnelkit.session import run_folder
from funnelkit.sources.tables import table_path, write_table


def stack_report(df: DataFrame, report: str, key: str | None, metrics: Sequence[str]) -> DataFrame:
    """Unfold a report into (report, key, metric, value) rows."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    wide = df.select(F.lit(report).alias("report"), key_col.alias("key"),
                     *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["report", "key"], list(metrics), "metric", "value")


# Report name -> (key column or None, numeric columns stacked as metrics).
REPORT_LAYOUT = {
    "funnel": ("stage", ["users", "pct_of_signup", "dropoff_pct"]),
    **{f"segment_{by}": (by, ["total", "converted", "conv_rate", "cac_proxy"])
       for by in segments.SEGMENT_DIMENSIONS},
    "behavior": ("converted", ["avg_sessions", "avg_duration_sec", "avg_pages"]),
    "activation": (None, ["non_activated_cr", "activated_cr", "lift"]),
    "revenue": (None, ["orphan_payments", "events_without_records", "failed_payment_attempts", "total_revenue"]),
    "revenue_by_source": ("traffic_source", ["revenue", "payment_count", "avg_ticket"]),
}


def analysis_reports(spark: SparkSession, clean_dir: str, work_dir: str | None = None) -> dict[str, DataFrame]:
    """Each report of the analysis as its own DataFrame, all sharing one event-paid cohort."""
    t = CleanTables(spark, clean_dir, already_clean=True)
    paid = t.paid_events
    if work_dir:
        write_table(paid, work_dir, "paid_users_events")
        paid = spark.read.schema("user_id long").parquet(table_path(work_dir, "paid_users_events"))
    return {
        "funnel": funnel.funnel_stages(t.events),
        **{f"segment_{by}": segments.segment_conversion(t.users, paid, by) for by in segments.SEGMENT_DIMENSIONS},
        "behavior": behavior.behavior_by_conversion(t.users, t.sessions, paid),
        "activation": activation.activation_lift(t.users, activation.early_sessions(t.events, t.sessions), paid),
        "revenue": revenue.revenue_reconciliation(paid, t.paid_ledger, t.payments),
        "revenue_by_source": revenue.revenue_by_source_payments(t.payments, t.users),
    }


def analyze(spark: SparkSession, clean_dir: str, work_dir: str | None = None) -> DataFrame:
    """Funnel, segment, behaviour, activation and revenue reports over the clean tables of
    ``clean_dir``, stacked as (report, key, metric, value)."""
    reports = analysis_reports(spark, clean_dir, work_dir)
    parts = [stack_report(reports[name], name, key, metrics) for name, (key, metrics) in REPORT_LAYOUT.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def funnel_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the clean tables that the cleaning job has published for ``data_dir``."""
    return analyze(spark, published_clean_tables(spark, data_dir), run_folder(spark, "analysis"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the stacked result, built from the reports' own SQL.


def _stacked_sql() -> str:
    from funnelkit.operators import activation as A
    from funnelkit.operators import behavior as B
    from funnelkit.operators import funnel as Fn
    from funnelkit.operators import revenue as Rv
    from funnelkit.operators import segments as S

    sources = {
        "funnel": Fn.FUNNEL_STAGES_SQL,
        "segment_device": S.SEGMENT_CONVERSION_DEVICE_SQL,
        "segment_traffic_source": S.SEGMENT_CONVERSION_TRAFFIC_SOURCE_SQL,
        "segment_country": S.SEGMENT_CONVERSION_COUNTRY_SQL,
        "behavior": B.BEHAVIOR_BY_CONVERSION_SQL,
        "activation": A.ACTIVATION_LIFT_SQL,
        "revenue": Rv.REVENUE_RECONCILIATION_SQL,
        "revenue_by_source": Rv.REVENUE_BY_SOURCE_PAYMENTS_SQL,
    }
    parts = []
    for name, (key, metrics) in REPORT_LAYOUT.items():
        key_sql = f"CAST({key} AS VARCHAR)" if key else "CAST(NULL AS VARCHAR)"
        for m in metrics:
            parts.append(f"SELECT '{name}' AS report, {key_sql} AS key, '{m}' AS metric, "
                         f"CAST({m} AS DOUBLE) AS value FROM ({sources[name]})")
    return "\nUNION ALL\n".join(parts)


FUNNEL_ANALYSIS_JOB_SQL = _stacked_sql()
