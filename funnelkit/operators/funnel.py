"""Signup-to-paid funnel: stage counts, step rates, time to convert, drop-off ranking.

Stage counts are independent distinct-user counts per event type (no ordering or
timing between stages), computed with one grouped aggregation over the event
log.  Spark plans ``count(DISTINCT user_id)`` grouped by type as a partial
aggregation on (type, user) followed by a count, so the work is spread over
the cluster and a very active user is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.numeric import approx_distinct, elapsed_seconds, ratio, round_half_even
from funnelkit.operators.cleaning import CLEAN_CTES_SQL
from funnelkit.operators.cohorts import SUCCESS_STATUSES, paid_users_ledger
from funnelkit.operators.medians import group_medians

# Funnel stages in order: (label, event type).
FUNNEL_STAGES = (
    ("signup", "signup"),
    ("onboarding_started", "onboarding_start"),
    ("onboarding_completed", "onboarding_complete"),
    ("trial_started", "trial_start"),
    ("payment_initiated", "payment_initiated"),
    ("payment_success", "payment_success"),
)

# Columns of the wide funnel: (column, event type).
WIDE_FUNNEL = (
    ("signup", "signup"),
    ("onboarding", "onboarding_complete"),
    ("trial", "trial_start"),
    ("payment", "payment_success"),
)


def stage_table(spark, stages: Sequence[tuple[str, str]] = FUNNEL_STAGES) -> DataFrame:
    """The ordered stage list as a small DataFrame (stage, stage_order, event_type)."""
    rows = [F.struct(F.lit(label).alias("stage"), F.lit(i).alias("stage_order"), F.lit(kind).alias("event_type"))
            for i, (label, kind) in enumerate(stages, start=1)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def stage_user_counts(events: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Distinct non-NULL users per event type, for the requested types only."""
    return (
        events.where(F.col("event_type").isin(list(event_types)) & F.col("user_id").isNotNull())
        .groupBy("event_type")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def approx_stage_user_counts(events: DataFrame, event_types: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per event type (fixed memory per group)."""
    return (
        events.where(F.col("event_type").isin(list(event_types)) & F.col("user_id").isNotNull())
        .groupBy("event_type")
        .agg(approx_distinct("user_id", rsd).alias("users"))
    )


def funnel_from_counts(spark, counts: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Turn per-type user counts into the six-row funnel with rounded percentages.

    The window runs over the six stage rows only, so it needs no partitioning.
    """
    w = Window.orderBy("stage_order")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    joined = stage_table(spark, stages).join(counts, "event_type", "left").withColumn(
        "users", F.coalesce(F.col("users"), F.lit(0)).cast("long"))
    first = F.first("users").over(whole)
    following = F.lead("users").over(w)
    out = joined.select(
        "stage",
        F.col("stage_order").cast("int").alias("stage_order"),
        "users",
        round_half_even(ratio("users", first) * 100, 1).alias("pct_of_signup"),
        round_half_even(F.lit(100.0) - ratio(following, F.col("users")) * 100, 1).alias("dropoff_pct"),
    )
    return out.withColumn("dropoff_from_previous_pct", F.lag("dropoff_pct").over(w)).orderBy("stage_order")


def funnel_stages(events: DataFrame, stages: Sequence[tuple[str, str]] = FUNNEL_STAGES) -> DataFrame:
    """Distinct users per stage, share of signups, drop-off to the next and from the previous stage.

    Percentages are rounded to one decimal half-to-even and are NULL on a zero
    denominator; a stage without users still has a row.  Drop-off can be
    negative because stages are counted independently.
    """
    counts = stage_user_counts(events, [t for _, t in stages])
    return funnel_from_counts(events.sparkSession, counts, stages)


def funnel_stages_approx(events: DataFrame, stages=FUNNEL_STAGES, rsd: float = 0.01) -> DataFrame:
    """Funnel with approximate distinct users per stage and unrounded share of signups."""
    counts = approx_stage_user_counts(events, [t for _, t in stages], rsd)
    w = Window.orderBy("stage_order").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    joined = stage_table(events.sparkSession, stages).join(counts, "event_type", "left")
    est = F.coalesce(F.col("users"), F.lit(0.0))
    return joined.select(
        "stage",
        F.col("stage_order").cast("int").alias("stage_order"),
        est.alias("users_estimate"),
        (ratio(est, F.first(est).over(w)) * 100).alias("pct_of_signup"),
    ).orderBy("stage_order")


def funnel_counts_wide(events: DataFrame, columns: Sequence[tuple[str, str]] = WIDE_FUNNEL) -> DataFrame:
    """One row of distinct users per named event type.

    Uses one grouped distinct count and folds the rows into columns, instead of
    several ``count(DISTINCT CASE ...)`` that would multiply the input rows.
    """
    counts = stage_user_counts(events, [t for _, t in columns])
    return counts.agg(*[
        F.coalesce(F.sum(F.when(F.col("event_type") == kind, F.col("users"))), F.lit(0)).cast("long").alias(name)
        for name, kind in columns
    ])


def funnel_conversion_rates(events: DataFrame, payments: DataFrame,
                            statuses: Sequence[str] = SUCCESS_STATUSES) -> DataFrame:
    """Signup, onboarding and trial users, ledger payers with any event, and step rates.

    ``payment`` counts ledger-paid users that have at least one clean event;
    the rates are unrounded fractions and may exceed 1.
    """
    wide = funnel_counts_wide(events, WIDE_FUNNEL[:3])
    active = events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    payers = active.join(paid_users_ledger(payments, statuses), "user_id", "left_semi").agg(F.count("*")).scalar()
    return wide.select(
        "signup", "onboarding", "trial", payers.alias("payment"),
        ratio("onboarding", "signup").alias("signup_to_onboarding"),
        ratio("trial", "onboarding").alias("onboarding_to_trial"),
        ratio(payers, F.col("trial")).alias("trial_to_payment"),
    )


def time_to_convert_by_user(events: DataFrame, payments: DataFrame,
                            statuses: Sequence[str] = SUCCESS_STATUSES) -> DataFrame:
    """Per user: first signup event time, first successful payment time and the gap in seconds.

    Both sides are reduced to one row per user before the join; the payment
    may precede the signup, giving a negative gap.
    """
    signups = (events.where((F.col("event_type") == "signup") & F.col("user_id").isNotNull())
               .groupBy("user_id").agg(F.min("event_time").alias("signup_time")))
    paid = (payments.where(F.col("payment_status").isin(list(statuses)) & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("payment_date").alias("paid_time")))
    return signups.join(paid, "user_id").select(
        "user_id", "signup_time", "paid_time",
        F.round(elapsed_seconds("signup_time", "paid_time")).cast("long").alias("gap_seconds"),
    )


def time_to_convert(events: DataFrame, payments: DataFrame, statuses: Sequence[str] = SUCCESS_STATUSES) -> DataFrame:
    """Number of converting users and their mean signup-to-payment gap in seconds."""
    per_user = time_to_convert_by_user(events, payments, statuses)
    return per_user.agg(F.count("*").alias("users"), F.avg("gap_seconds").alias("avg_seconds"))


def stage_dropoff_ranking(funnel: DataFrame) -> DataFrame:
    """Rank the stage-to-stage transitions by drop-off (1 = largest; ties share a rank)."""
    w = Window.orderBy("stage_order")
    transitions = funnel.select(
        F.col("stage").alias("from_stage"),
        F.lead("stage").over(w).alias("to_stage"),
        "dropoff_pct",
        "stage_order",
    ).where(F.col("to_stage").isNotNull())
    rank = F.rank().over(Window.orderBy(F.col("dropoff_pct").desc_nulls_last()))
    return transitions.select("from_stage", "to_stage", "dropoff_pct", rank.cast("int").alias("drop_rank"),
                              "stage_order").orderBy("drop_rank", "stage_order").drop("stage_order")



def signup_cohort_funnel(users: DataFrame, events: DataFrame,
                         stages: Sequence[tuple[str, str]] = FUNNEL_STAGES) -> DataFrame:
    """The funnel per signup week: how many users of each weekly cohort reach each stage.

    A cohort is the clean users (with an id) whose signup date falls in one
    week, weeks starting on Monday.  A user reaches a stage when any of their
    clean events has the stage's type; ``pct_of_cohort`` is rounded to one
    decimal half-to-even.  Every week has all stages, with zero users where
    none reached one.

    Events are reduced to one row of stage flags per user (combined map-side,
    so a very active user sends one row per map task), which meets the cohort
    on the same user partitioning; the per-week sums are then unfolded into
    one row per stage.
    """
    types = [t for _, t in stages]
    cohort = users.where(F.col("user_id").isNotNull()).select(
        "user_id", F.to_date(F.date_trunc("week", "signup_date")).alias("signup_week"))
    flags = events.where(F.col("event_type").isin(types) & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.max(F.when(F.col("event_type") == t, F.lit(1))).alias(f"_s{i}") for i, t in enumerate(types)])
    weeks = cohort.join(flags, "user_id", "left").groupBy("signup_week").agg(
        F.count("*").alias("cohort_users"), *[F.count(f"_s{i}").alias(f"_u{i}") for i in range(len(types))])
    rows = F.array(*[F.struct(F.lit(label).alias("stage"), F.lit(i).alias("stage_order"),
                              F.col(f"_u{i - 1}").alias("users"))
                     for i, (label, _) in enumerate(stages, start=1)])
    return weeks.select("signup_week", "cohort_users", F.inline(rows)).select(
        "signup_week", "cohort_users", "stage",
        F.col("stage_order").cast("int").alias("stage_order"),
        F.col("users").cast("long").alias("users"),
        round_half_even(ratio("users", "cohort_users") * 100, 1).alias("pct_of_cohort"),
    ).orderBy("signup_week", "stage_order")


def stage_gaps_by_user(events: DataFrame, stages: Sequence[tuple[str, str]] = FUNNEL_STAGES) -> DataFrame:
    """Per user and stage transition, hours from the first event of one stage to the first of the next.

    Only users with both stages get a row; the gap is negative when the later
    stage came first.  Each user's first times are one map-side-combined
    aggregation, then fanned out to one row per transition.
    """
    types = [t for _, t in stages]
    firsts = events.where(F.col("event_type").isin(types) & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.min(F.when(F.col("event_type") == t, F.col("event_time"))).alias(f"_t{i}") for i, t in enumerate(types)])
    steps = F.array(*[
        F.struct(
            F.lit(stages[i][0]).alias("stage"),
            F.lit(stages[i + 1][0]).alias("next_stage"),
            F.lit(i + 1).alias("stage_order"),
            (elapsed_seconds(f"_t{i}", f"_t{i + 1}") / F.lit(3600.0)).alias("gap_hours"),
        )
        for i in range(len(stages) - 1)
    ])
    return firsts.select("user_id", F.inline(steps)).where(F.col("gap_hours").isNotNull())


def stage_time_gaps(events: DataFrame, stages: Sequence[tuple[str, str]] = FUNNEL_STAGES) -> DataFrame:
    """Per stage transition: users with both stages, those in order, and the exact median and
    mean hours between first events over the in-order users.

    Slow steps show up as large gaps even where few users are lost.  The
    median is exact (``operators.medians.group_medians``); a transition no user
    made in order has NULL median and mean.
    """
    gaps = stage_gaps_by_user(events, stages)
    in_order = gaps.where(F.col("gap_hours") >= 0)
    counts = gaps.groupBy("stage").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("gap_hours") >= 0).alias("in_order_users"),
        F.avg(F.when(F.col("gap_hours") >= 0, F.col("gap_hours"))).alias("avg_gap_hours"),
    )
    medians = group_medians(in_order, "stage", "gap_hours").withColumnRenamed("median", "median_gap_hours")
    transitions = events.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(stages[i][0]).alias("stage"), F.lit(stages[i + 1][0]).alias("next_stage"),
                 F.lit(i + 1).alias("stage_order"))
        for i in range(len(stages) - 1)
    ])))
    return transitions.join(counts, "stage", "left").join(medians, "stage", "left").select(
        "stage", "next_stage",
        F.col("stage_order").cast("int").alias("stage_order"),
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
        F.coalesce(F.col("in_order_users"), F.lit(0)).cast("long").alias("in_order_users"),
        "median_gap_hours", "avg_gap_hours",
    ).orderBy("stage_order")

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw views, used by the tests.

_STAGES_VALUES = ", ".join(f"('{label}', {i}, '{kind}')" for i, (label, kind) in enumerate(FUNNEL_STAGES, start=1))

_FUNNEL_CTES = CLEAN_CTES_SQL + f""",
stages AS (SELECT * FROM (VALUES {_STAGES_VALUES}) s(stage, stage_order, event_type)),
stage_counts AS (SELECT event_type, count(DISTINCT user_id) AS users FROM clean_events
                 WHERE user_id IS NOT NULL GROUP BY event_type),
stage_users AS (SELECT s.stage, s.stage_order, coalesce(c.users, 0)::BIGINT AS users
                FROM stages s LEFT JOIN stage_counts c ON s.event_type = c.event_type),
funnel AS (
  SELECT stage, stage_order, users,
         round_even(users::DOUBLE / NULLIF(first_value(users) OVER (ORDER BY stage_order), 0) * 100 * 10, 0) / 10
           AS pct_of_signup,
         round_even((100 - (lead(users) OVER (ORDER BY stage_order))::DOUBLE / NULLIF(users, 0) * 100) * 10, 0) / 10
           AS dropoff_pct
  FROM stage_users),
funnel_stages AS (
  SELECT stage, stage_order::INTEGER AS stage_order, users, pct_of_signup, dropoff_pct,
         lag(dropoff_pct) OVER (ORDER BY stage_order) AS dropoff_from_previous_pct
  FROM funnel)
"""

FUNNEL_STAGES_SQL = _FUNNEL_CTES + "SELECT * FROM funnel_stages ORDER BY stage_order"

STAGE_DROPOFF_RANKING_SQL = _FUNNEL_CTES + """
SELECT from_stage, to_stage, dropoff_pct,
       (rank() OVER (ORDER BY dropoff_pct DESC NULLS LAST))::INTEGER AS drop_rank
FROM (SELECT stage AS from_stage, lead(stage) OVER (ORDER BY stage_order) AS to_stage, dropoff_pct
      FROM funnel_stages)
WHERE to_stage IS NOT NULL
"""

_TIME_TO_CONVERT_CTES = CLEAN_CTES_SQL + """,
s AS (SELECT user_id, min(event_time) AS signup_time FROM clean_events
      WHERE event_type = 'signup' AND user_id IS NOT NULL GROUP BY user_id),
p AS (SELECT user_id, min(payment_date) AS paid_time FROM clean_payments
      WHERE payment_status IN ('success', 'successful') AND user_id IS NOT NULL GROUP BY user_id),
gaps AS (SELECT s.user_id, signup_time, paid_time,
                (epoch(paid_time) - epoch(signup_time))::BIGINT AS gap_seconds
         FROM s JOIN p ON s.user_id = p.user_id)
"""

TIME_TO_CONVERT_BY_USER_SQL = _TIME_TO_CONVERT_CTES + "SELECT * FROM gaps"

TIME_TO_CONVERT_SQL = _TIME_TO_CONVERT_CTES + "SELECT count(*) AS users, avg(gap_seconds) AS avg_seconds FROM gaps"

SIGNUP_COHORT_FUNNEL_SQL = CLEAN_CTES_SQL + f""",
stages AS (SELECT * FROM (VALUES {_STAGES_VALUES}) s(stage, stage_order, event_type)),
cohort AS (SELECT user_id, date_trunc('week', signup_date)::DATE AS signup_week
           FROM clean_users WHERE user_id IS NOT NULL),
weeks AS (SELECT signup_week, count(*) AS cohort_users FROM cohort GROUP BY signup_week),
reached AS (SELECT c.signup_week, e.event_type, count(DISTINCT e.user_id) AS users
            FROM clean_events e JOIN cohort c ON e.user_id = c.user_id GROUP BY c.signup_week, e.event_type)
SELECT w.signup_week, w.cohort_users, s.stage, s.stage_order::INTEGER AS stage_order,
       coalesce(r.users, 0)::BIGINT AS users,
       round_even(coalesce(r.users, 0)::DOUBLE / w.cohort_users * 100 * 10, 0) / 10 AS pct_of_cohort
FROM weeks w CROSS JOIN stages s
LEFT JOIN reached r ON r.signup_week = w.signup_week AND r.event_type = s.event_type
ORDER BY w.signup_week, s.stage_order
"""

_STEP_VALUES = ", ".join(
    f"('{FUNNEL_STAGES[i][0]}', '{FUNNEL_STAGES[i + 1][0]}', {i + 1}, '{FUNNEL_STAGES[i][1]}', '{FUNNEL_STAGES[i + 1][1]}')"
    for i in range(len(FUNNEL_STAGES) - 1))

STAGE_TIME_GAPS_SQL = CLEAN_CTES_SQL + f""",
steps AS (SELECT * FROM (VALUES {_STEP_VALUES}) s(stage, next_stage, stage_order, from_type, to_type)),
firsts AS (SELECT user_id, event_type, min(event_time) AS first_time FROM clean_events
           WHERE user_id IS NOT NULL GROUP BY user_id, event_type),
gaps AS (SELECT s.stage, (epoch(b.first_time) - epoch(a.first_time)) / 3600.0 AS gap_hours
         FROM steps s JOIN firsts a ON a.event_type = s.from_type
         JOIN firsts b ON b.event_type = s.to_type AND b.user_id = a.user_id)
SELECT s.stage, s.next_stage, s.stage_order::INTEGER AS stage_order,
       count(g.gap_hours)::BIGINT AS users,
       count(g.gap_hours) FILTER (WHERE g.gap_hours >= 0)::BIGINT AS in_order_users,
       median(g.gap_hours) FILTER (WHERE g.gap_hours >= 0) AS median_gap_hours,
       avg(g.gap_hours) FILTER (WHERE g.gap_hours >= 0) AS avg_gap_hours
FROM steps s LEFT JOIN gaps g ON g.stage = s.stage
GROUP BY s.stage, s.next_stage, s.stage_order
ORDER BY s.stage_order
"""
