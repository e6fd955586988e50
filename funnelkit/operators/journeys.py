"""The order in which users first reach the funnel events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.numeric import ratio
from funnelkit.operators.cleaning import CLEAN_CTES_SQL
from funnelkit.operators.cohorts import flag_converted

# Event types in the order that equal times follow.
PATH_ORDER = ("signup", "onboarding_start", "onboarding_complete", "trial_start", "payment_initiated",
              "payment_failed", "payment_success")


def user_paths(events: DataFrame, order: Sequence[str] = PATH_ORDER) -> DataFrame:
    """Per user: the event types they have, by first time, as ``signup > trial_start``.

    One aggregation keeps a time for each type, so a user's state has a fixed size
    however many events they have.
    """
    firsts = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.min(F.when(F.col("event_type") == kind, F.col("event_time"))).alias(kind) for kind in order])
    steps = F.array(*[F.when(F.col(kind).isNotNull(), F.struct(F.col(kind).alias("at"), F.lit(i).alias("place"), F.lit(kind).alias("kind")))
                      for i, kind in enumerate(order)])
    path = F.array_join(F.transform(F.array_sort(F.array_compact(steps)), lambda s: s["kind"]), " > ")
    return firsts.select("user_id", path.alias("path")).where("path != ''")


def journey_paths(events: DataFrame, paid_ledger: DataFrame) -> DataFrame:
    """Per path: its users, their share of all users and how many of them have paid by the ledger."""
    paths = flag_converted(user_paths(events), paid_ledger, "paid").groupBy("path").agg(
        F.count("*").alias("users"), F.sum("paid").alias("ledger_paid_users"))
    everyone = paths.agg(F.sum("users")).scalar()
    return paths.select("path", "users", ratio("users", everyone).alias("user_share"), "ledger_paid_users")


# Reference SQL (DuckDB) over the raw views, used by the tests.

JOURNEY_PATHS_SQL = CLEAN_CTES_SQL + f"""
, firsts AS (
  SELECT user_id, event_type, min(event_time) AS first_time, list_position({list(PATH_ORDER)}, event_type) AS place
  FROM clean_events WHERE user_id IS NOT NULL GROUP BY user_id, event_type
), paths AS (
  SELECT user_id, string_agg(event_type, ' > ' ORDER BY first_time, place) AS path FROM firsts GROUP BY user_id
)
SELECT path, count(*) AS users, count(*) / (SELECT count(*) FROM paths) AS user_share,
       count(l.user_id) AS ledger_paid_users
FROM paths LEFT JOIN paid_users_ledger l USING (user_id)
GROUP BY path
"""
