"""Session behaviour per user and its relation to conversion.

Sessions are aggregated to one row per user before they meet users or
payments.  Joining sessions and payments first, as the original worksheet did,
multiplies each user's session count by their number of payment rows;
``multiply_by_payments=True`` reproduces that inflated figure on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.numeric import ratio, round_half_even
from funnelkit.operators.cleaning import CLEAN_CTES_SQL
from funnelkit.operators.cohorts import flag_converted


def session_rollup(sessions: DataFrame) -> DataFrame:
    """Per non-NULL user: distinct sessions, mean duration and total pages over session rows.

    Repeated rows count once in ``session_count`` but each time in the mean and
    sum.  The distinct count is planned as a partial aggregation on
    (user, session) first, so a very active user is spread over many tasks.
    """
    return sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("session_id").alias("session_count"),
        F.avg("session_duration_sec").alias("avg_duration"),
        F.coalesce(F.sum("pages_viewed"), F.lit(0.0)).alias("total_pages"),
    )


def behavior_by_conversion(users: DataFrame, sessions: DataFrame, paid: DataFrame) -> DataFrame:
    """Mean per-user sessions, duration and pages for converted (1) and other (0) users.

    Users without sessions enter with zeros and every user weighs the same;
    results are rounded to two decimals half-to-even.
    """
    flagged = flag_converted(users.select("user_id"), paid)
    per_user = flagged.join(session_rollup(sessions), "user_id", "left").fillna(
        0, subset=["session_count", "avg_duration", "total_pages"])
    return per_user.groupBy("converted").agg(
        round_half_even(F.avg("session_count"), 2).alias("avg_sessions"),
        round_half_even(F.avg("avg_duration"), 2).alias("avg_duration_sec"),
        round_half_even(F.avg("total_pages"), 2).alias("avg_pages"),
    ).orderBy("converted")


def user_behavior(users: DataFrame, sessions: DataFrame, payments: DataFrame, paid_ledger: DataFrame,
                  multiply_by_payments: bool = False) -> DataFrame:
    """Per clean user: session rows, mean duration, total pages and a ledger-paid flag.

    ``session_count`` counts session rows (repeats included); mean and total are
    NULL without sessions.  With ``multiply_by_payments`` the count and the
    pages are multiplied by the user's number of payment rows (at least 1).
    """
    per_user = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("session_id").alias("session_count"),
        F.avg("session_duration_sec").alias("avg_duration"),
        F.sum("pages_viewed").alias("total_pages"),
    )
    out = flag_converted(users.select("user_id"), paid_ledger)
    out = out.join(per_user, "user_id", "left").withColumn(
        "session_count", F.coalesce(F.col("session_count"), F.lit(0)).cast("long"))
    if multiply_by_payments:
        rows = payments.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("_m"))
        out = out.join(rows, "user_id", "left").withColumn("_m", F.coalesce(F.col("_m"), F.lit(1)))
        out = out.withColumn("session_count", (F.col("session_count") * F.col("_m")).cast("long")) \
                 .withColumn("total_pages", F.col("total_pages") * F.col("_m"))
    return out.select("user_id", "session_count", "avg_duration", "total_pages",
                      F.col("converted").cast("int").alias("converted"))


def engagement_conversion(behavior: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Split users into high and low engagement by session count and compare conversion."""
    segment = F.when(F.col("session_count") >= min_sessions, F.lit("high_engagement")) \
        .otherwise(F.lit("low_engagement"))
    grouped = behavior.groupBy(segment.alias("segment")).agg(
        F.count("*").alias("users"), F.sum("converted").cast("long").alias("converted_users"))
    return grouped.select("segment", "users", "converted_users",
                          ratio("converted_users", "users").alias("conversion_rate")).orderBy("segment")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw views, used by the tests.

SESSION_ROLLUP_SQL = CLEAN_CTES_SQL + """
SELECT user_id, count(DISTINCT session_id) AS session_count, avg(session_duration_sec) AS avg_duration,
       coalesce(sum(pages_viewed), 0) AS total_pages
FROM clean_sessions WHERE user_id IS NOT NULL GROUP BY user_id
"""

BEHAVIOR_BY_CONVERSION_SQL = CLEAN_CTES_SQL + """,
r AS (SELECT user_id, count(DISTINCT session_id) AS session_count, avg(session_duration_sec) AS avg_duration,
             coalesce(sum(pages_viewed), 0) AS total_pages
      FROM clean_sessions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT converted,
       round_even(avg(coalesce(session_count, 0)) * 100, 0) / 100 AS avg_sessions,
       round_even(avg(coalesce(avg_duration, 0)) * 100, 0) / 100 AS avg_duration_sec,
       round_even(avg(coalesce(total_pages, 0)) * 100, 0) / 100 AS avg_pages
FROM (SELECT u.user_id, (CASE WHEN p.user_id IS NOT NULL THEN 1 ELSE 0 END)::INTEGER AS converted
      FROM clean_users u LEFT JOIN paid_users_events p ON u.user_id = p.user_id) f
LEFT JOIN r ON f.user_id = r.user_id
GROUP BY converted ORDER BY converted
"""
