"""Activation: sessions shortly after onboarding, and their effect on conversion.

A session is *early* when it starts at or after some anchor event of the same
user (``onboarding_complete``) and at most a window of elapsed time after it,
both ends included.  Windows of one user are pooled: a session inside two
windows counts once.

A direct equi-join of sessions and anchor events on the user, filtered by the
time range, builds every (session, anchor) pair of a user first; for an account
with millions of sessions and anchors that is quadratic in one task.  Instead:

1. time is cut into buckets of one *unit* (the window, or a common divisor of
   several windows) and anchors are reduced to one row per (user, bucket) with
   their earliest and latest time — a map-side combined aggregation;
2. each bucket summary is copied to the next ``max_units`` buckets (a fixed,
   small fan-out) and equi-joined to sessions on (user, bucket);
3. from the summaries a session sees, the smallest window (in units, up to
   ``max_units``) that makes it early follows exactly: an anchor in the session's own bucket and
   not after it is within one unit; an anchor k buckets earlier is within k
   units when the latest anchor of that bucket is, and within k + 1 units
   otherwise.

Every session meets at most ``max_units + 1`` summary rows, so the cost is
linear in sessions and anchors and the join keys spread a busy user over all
of its time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.numeric import micros_since_epoch, ratio, round_half_even
from funnelkit.operators.cleaning import CLEAN_CTES_SQL
from funnelkit.operators.cohorts import flag_converted

DAY_SECONDS = 86400
ANCHOR_EVENT = "onboarding_complete"


def _micros(c: str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less time (independent of the session zone)."""
    return micros_since_epoch(c)


def _bucket(x: Column, width: int) -> Column:
    """Floor division of a micros value by ``width`` that is exact for any sign."""
    return ((x - F.pmod(x, F.lit(width))) / F.lit(width)).cast("long")


def session_window_units(events: DataFrame, sessions: DataFrame, unit_seconds: int, max_units: int,
                         anchor_type: str = ANCHOR_EVENT) -> DataFrame:
    """Per (user, session): the smallest d in 1..max_units such that the session starts
    within d * unit_seconds after some anchor event of its user.

    Sessions with no anchor within ``max_units`` units are absent.  A session is
    early for a window of n units (n <= max_units) exactly when its ``units`` is
    at most n.
    """
    width = int(unit_seconds) * 1_000_000
    anchors = (
        events.where((F.col("event_type") == anchor_type) & F.col("user_id").isNotNull())
        .select("user_id", _micros("event_time").alias("_a"))
        .withColumn("_b", _bucket(F.col("_a"), width))
        .groupBy("user_id", "_b")
        .agg(F.min("_a").alias("_a_min"), F.max("_a").alias("_a_max"))
    )
    spread = anchors.select(
        "user_id", "_a_min", "_a_max",
        F.explode(F.sequence(F.lit(0), F.lit(int(max_units)))).alias("_k"), "_b",
    ).withColumn("_b", F.col("_b") + F.col("_k"))
    starts = (
        sessions.where(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
        .select("user_id", "session_id", _micros("session_start").alias("_s"))
        .withColumn("_b", _bucket(F.col("_s"), width))
    )
    k = F.col("_k")
    s = F.col("_s")
    units = F.when(k == 0, F.when(F.col("_a_min") <= s, F.lit(1))).otherwise(
        F.when(F.col("_a_max") >= s - k * F.lit(width), k).otherwise(k + 1))
    matched = starts.join(spread, ["user_id", "_b"]).select("user_id", "session_id", units.alias("units"))
    return matched.where(F.col("units") <= int(max_units)).groupBy("user_id", "session_id").agg(
        F.min("units").cast("int").alias("units"))


def early_sessions(events: DataFrame, sessions: DataFrame, window_seconds: int = 2 * DAY_SECONDS,
                   anchor_type: str = ANCHOR_EVENT) -> DataFrame:
    """Per user with any: distinct sessions starting 0..window_seconds after an anchor event."""
    units = session_window_units(events, sessions, window_seconds, 1, anchor_type)
    return units.where(F.col("units") <= 1).groupBy("user_id").agg(F.count("*").alias("early_sessions"))


def early_session_counts(events: DataFrame, sessions: DataFrame, days: Sequence[int],
                         anchor_type: str = ANCHOR_EVENT) -> DataFrame:
    """Per user: early sessions for several windows of whole days at once (``early_<d>``)."""
    units = session_window_units(events, sessions, DAY_SECONDS, max(days), anchor_type)
    return units.groupBy("user_id").agg(*[
        F.count_if(F.col("units") <= d).alias(f"early_{d}") for d in days])


def _days_label(window_seconds: int) -> str:
    days = window_seconds / DAY_SECONDS
    return str(int(days)) if days == int(days) else f"{days:g}"


def activation_lift(users: DataFrame, early: DataFrame, paid: DataFrame, min_sessions: int = 3,
                    window_seconds: int = 2 * DAY_SECONDS) -> DataFrame:
    """Conversion of activated users (at least ``min_sessions`` early sessions) against the rest.

    An empty non-activated group counts as rate 0.001 and an empty activated
    group as 0; ``lift = activated / max(non_activated, 0.001)`` from unrounded
    rates.  Rates are rounded to three decimals, lift to two.
    """
    per_user = flag_converted(users.select("user_id"), paid).join(early, "user_id", "left")
    count = F.coalesce(F.col("early_sessions"), F.lit(0))
    activated = count >= min_sessions
    rates = per_user.agg(
        F.avg(F.when(~activated, F.col("converted"))).alias("_na"),
        F.avg(F.when(activated, F.col("converted"))).alias("_a"),
    )
    na = F.coalesce(F.col("_na"), F.lit(0.001))
    a = F.coalesce(F.col("_a"), F.lit(0.0))
    label = f"{min_sessions}+ sessions in {_days_label(window_seconds)} days post-onboarding"
    return rates.select(
        F.lit(label).alias("threshold"),
        round_half_even(na, 3).alias("non_activated_cr"),
        round_half_even(a, 3).alias("activated_cr"),
        round_half_even(a / F.greatest(na, F.lit(0.001)), 2).alias("lift"),
    )


def activation_lift_by_segment(users: DataFrame, early: DataFrame, paid: DataFrame,
                               dimensions: Sequence[str] = ("device", "traffic_source"), min_sessions: int = 3,
                               window_seconds: int = 2 * DAY_SECONDS) -> DataFrame:
    """The activation lift of ``activation_lift`` within every value of each segment dimension.

    One row per (dimension, segment), NULL segments kept as their own group,
    with the users and activated users of the segment and the same rates,
    empty-group rules and rounding.  Each user row is unfolded into one row
    per dimension and everything is one grouped aggregation, so a segment
    holding a third of the users is combined map-side like any other.
    """
    dims = list(dimensions)
    per_user = flag_converted(users.select("user_id", *dims), paid).join(early, "user_id", "left")
    activated = F.coalesce(F.col("early_sessions"), F.lit(0)) >= min_sessions
    unfolded = per_user.select("converted", activated.alias("_act"), F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in dims])))
    rates = unfolded.groupBy("dimension", "segment").agg(
        F.count("*").alias("users"),
        F.count_if("_act").alias("activated_users"),
        F.avg(F.when(~F.col("_act"), F.col("converted"))).alias("_na"),
        F.avg(F.when(F.col("_act"), F.col("converted"))).alias("_a"),
    )
    na = F.coalesce(F.col("_na"), F.lit(0.001))
    a = F.coalesce(F.col("_a"), F.lit(0.0))
    label = f"{min_sessions}+ sessions in {_days_label(window_seconds)} days post-onboarding"
    return rates.select(
        "dimension", "segment", F.lit(label).alias("threshold"),
        F.col("users").cast("long"), F.col("activated_users").cast("long"),
        round_half_even(na, 3).alias("non_activated_cr"),
        round_half_even(a, 3).alias("activated_cr"),
        round_half_even(a / F.greatest(na, F.lit(0.001)), 2).alias("lift"),
    ).orderBy("dimension", F.col("segment").asc_nulls_first())


def activation_threshold_search(users: DataFrame, events: DataFrame, sessions: DataFrame, paid: DataFrame,
                                min_sessions: Sequence[int] = range(1, 7),
                                days: Sequence[int] = range(1, 8)) -> DataFrame:
    """Activation lift for every (min_sessions, days) rule, ranked by lift.

    Early-session counts for all windows come from one bucketed pass; every
    rule's group sizes and conversions are then conditional sums in a single
    aggregation over users, giving one row that is unfolded into one row per rule.
    """
    days = list(days)
    min_sessions = list(min_sessions)
    counts = early_session_counts(events, sessions, days)
    per_user = flag_converted(users.select("user_id"), paid).join(counts, "user_id", "left").fillna(
        0, subset=[f"early_{d}" for d in days])
    aggs = [F.count("*").alias("_n"), F.sum("converted").alias("_c")]
    rules = []
    for m in min_sessions:
        for d in days:
            hit = F.col(f"early_{d}") >= m
            aggs += [F.count_if(hit).alias(f"_act_{m}_{d}"),
                     F.sum(F.when(hit, F.col("converted")).otherwise(0)).alias(f"_conv_{m}_{d}")]
            rules.append(F.struct(F.lit(m).alias("min_sessions"), F.lit(d).alias("days"),
                                  F.col(f"_act_{m}_{d}").alias("act"), F.col(f"_conv_{m}_{d}").alias("conv")))
    totals = per_user.agg(*aggs)
    long = totals.select("_n", "_c", F.inline(F.array(*rules)))
    na = F.coalesce(ratio(F.col("_c") - F.col("conv"), F.col("_n") - F.col("act")), F.lit(0.001))
    a = F.coalesce(ratio("conv", "act"), F.lit(0.0))
    lift = a / F.greatest(na, F.lit(0.001))
    scored = long.select(
        F.col("min_sessions").cast("int"), F.col("days").cast("int"),
        F.col("act").cast("long").alias("activated_users"),
        round_half_even(na, 3).alias("non_activated_cr"),
        round_half_even(a, 3).alias("activated_cr"),
        lift.alias("_lift"),
    )
    from pyspark.sql import Window

    rank = F.rank().over(Window.orderBy(F.col("_lift").desc()))
    return scored.select(
        "min_sessions", "days", "activated_users", "non_activated_cr", "activated_cr",
        round_half_even(F.col("_lift"), 2).alias("lift"), rank.cast("int").alias("lift_rank"),
    ).orderBy("lift_rank", "min_sessions", "days")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw views, used by the tests.  It states the
# definition by brute force, pairing every session with every anchor of its
# user, which is fine for test-sized tables.

_PAIRS_CTES = CLEAN_CTES_SQL + """,
anchors AS (SELECT user_id, event_time FROM clean_events WHERE event_type = 'onboarding_complete'),
gaps AS (SELECT s.user_id, s.session_id, epoch(s.session_start) - epoch(a.event_time) AS gap
         FROM clean_sessions s JOIN anchors a ON s.user_id = a.user_id
         WHERE s.session_start >= a.event_time),
flags AS (SELECT u.user_id, (CASE WHEN p.user_id IS NOT NULL THEN 1 ELSE 0 END) AS converted
          FROM clean_users u LEFT JOIN paid_users_events p ON u.user_id = p.user_id)
"""

EARLY_SESSIONS_SQL = _PAIRS_CTES + """
SELECT user_id, count(DISTINCT session_id) AS early_sessions FROM gaps WHERE gap <= 172800 GROUP BY user_id
"""

ACTIVATION_LIFT_SQL = _PAIRS_CTES + """,
e AS (SELECT user_id, count(DISTINCT session_id) AS n FROM gaps WHERE gap <= 172800 GROUP BY user_id),
r AS (SELECT avg(CASE WHEN coalesce(e.n, 0) < 3 THEN converted END) AS na,
             avg(CASE WHEN coalesce(e.n, 0) >= 3 THEN converted END) AS a
      FROM flags f LEFT JOIN e ON f.user_id = e.user_id)
SELECT '3+ sessions in 2 days post-onboarding' AS threshold,
       round_even(coalesce(na, 0.001) * 1000, 0) / 1000 AS non_activated_cr,
       round_even(coalesce(a, 0.0) * 1000, 0) / 1000 AS activated_cr,
       round_even(coalesce(a, 0.0) / greatest(coalesce(na, 0.001), 0.001) * 100, 0) / 100 AS lift
FROM r
"""

ACTIVATION_THRESHOLD_SEARCH_SQL = _PAIRS_CTES + """,
grid AS (SELECT m, d FROM range(1, 7) t1(m), range(1, 8) t2(d)),
e AS (SELECT g.d, gaps.user_id, count(DISTINCT gaps.session_id) AS n
      FROM gaps JOIN (SELECT DISTINCT d FROM grid) g ON gaps.gap <= g.d * 86400 GROUP BY g.d, gaps.user_id),
per AS (SELECT g.m, g.d, f.user_id, f.converted, coalesce(e.n, 0) AS n
        FROM grid g CROSS JOIN flags f LEFT JOIN e ON e.d = g.d AND e.user_id = f.user_id),
r AS (SELECT m, d, count(*) FILTER (WHERE n >= m) AS activated_users,
             avg(CASE WHEN n < m THEN converted END) AS na, avg(CASE WHEN n >= m THEN converted END) AS a
      FROM per GROUP BY m, d),
s AS (SELECT m, d, activated_users, coalesce(na, 0.001) AS na, coalesce(a, 0.0) AS a,
             coalesce(a, 0.0) / greatest(coalesce(na, 0.001), 0.001) AS lift FROM r)
SELECT m::INTEGER AS min_sessions, d::INTEGER AS days, activated_users,
       round_even(na * 1000, 0) / 1000 AS non_activated_cr, round_even(a * 1000, 0) / 1000 AS activated_cr,
       round_even(lift * 100, 0) / 100 AS lift, (rank() OVER (ORDER BY lift DESC))::INTEGER AS lift_rank
FROM s
"""

ACTIVATION_LIFT_BY_SEGMENT_SQL = _PAIRS_CTES + """,
e AS (SELECT user_id, count(DISTINCT session_id) AS n FROM gaps WHERE gap <= 172800 GROUP BY user_id),
per AS (SELECT (CASE WHEN p.user_id IS NOT NULL THEN 1 ELSE 0 END) AS converted,
               coalesce(e.n, 0) >= 3 AS act, u.device, u.traffic_source
        FROM clean_users u LEFT JOIN paid_users_events p ON u.user_id = p.user_id
        LEFT JOIN e ON u.user_id = e.user_id),
seg AS (SELECT 'device' AS dimension, device::VARCHAR AS segment, converted, act FROM per
        UNION ALL SELECT 'traffic_source', traffic_source::VARCHAR, converted, act FROM per),
r AS (SELECT dimension, segment, count(*) AS users, count(*) FILTER (WHERE act) AS activated_users,
             avg(CASE WHEN NOT act THEN converted END) AS na, avg(CASE WHEN act THEN converted END) AS a
      FROM seg GROUP BY dimension, segment)
SELECT dimension, segment, '3+ sessions in 2 days post-onboarding' AS threshold, users, activated_users,
       round_even(coalesce(na, 0.001) * 1000, 0) / 1000 AS non_activated_cr,
       round_even(coalesce(a, 0.0) * 1000, 0) / 1000 AS activated_cr,
       round_even(coalesce(a, 0.0) / greatest(coalesce(na, 0.001), 0.001) * 100, 0) / 100 AS lift
FROM r ORDER BY dimension, segment NULLS FIRST
"""
