"""Tables that dashboards sum, rank and plot: one row per cell, nothing rounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.numeric import MONEY_TYPE, elapsed_seconds, ratio
from funnelkit.operators.cleaning import CLEAN_CTES_SQL
from funnelkit.operators.cohorts import SUCCESS_STATUSES
from funnelkit.operators.funnel import FUNNEL_STAGES

SEGMENTS = ("country", "device", "traffic_source", "plan_type")


def reached_stages(events: DataFrame, stages: Sequence[tuple[str, str]] = FUNNEL_STAGES) -> DataFrame:
    """Per user with events: 1 or 0 for each stage."""
    return events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.max((F.col("event_type") == kind).cast("int")).alias(name) for name, kind in stages])


def dashboard_extract(users: DataFrame, events: DataFrame, payments: DataFrame, statuses: Sequence[str] = SUCCESS_STATUSES) -> DataFrame:
    """Users, stages, ledger payers and revenue per signup month and segment; every measure adds up over any rows.

    NULL is a value like others.  Events and payments are reduced to a row per user before
    they meet the users.
    """
    names = [name for name, _ in FUNNEL_STAGES]
    paid = payments.where(F.col("payment_status").isin(list(statuses)) & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.lit(1).alias("ledger_payers"), F.sum(F.col("amount").cast(MONEY_TYPE)).alias("revenue"))
    rows = users.where(F.col("user_id").isNotNull()).join(reached_stages(events), "user_id", "left").join(paid, "user_id", "left")
    month = F.trunc(F.to_date("signup_date"), "month").alias("signup_month")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return rows.groupBy(month, *SEGMENTS).agg(
        F.count("*").alias("users"), *[total(c).alias(c) for c in (*names, "ledger_payers")], total("revenue").cast("double").alias("revenue"))


def dropoff_diagnosis(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per stage and group of users: how many went on, against all others at the stage.

    A group fixes one to four segments; NULL stands for any value.  Users are counted once
    per combination of all segments, and the groups are sums of these counts.
    """
    stages = reached_stages(events)
    steps = F.array(*[F.struct(F.lit(name).alias("from_stage"), F.col(name).alias("users"), (F.col(name) * F.col(following)).alias("went_on"))
                      for (name, _), (following, _) in zip(FUNNEL_STAGES, FUNNEL_STAGES[1:])])
    cells = users.join(stages, "user_id").select(*SEGMENTS, F.inline(steps)).where("users = 1").groupBy("from_stage", *SEGMENTS).agg(
        F.sum("users").alias("users"), F.sum("went_on").alias("went_on"))
    whole = cells.groupBy("from_stage").agg(F.sum("users").alias("all_users"), F.sum("went_on").alias("all_went_on"))
    # Each cell counts in every group made of some of its values; a missing value is in none.
    free = [F.array(F.lit(None).cast("string"), F.col(c)) for c in SEGMENTS]
    groups = cells
    for c, values in zip(SEGMENTS, free):
        groups = groups.withColumn(c, F.explode(F.when(F.col(c).isNull(), F.array(F.lit(None).cast("string"))).otherwise(values)))
    groups = groups.where(F.coalesce(*SEGMENTS).isNotNull()).groupBy("from_stage", *SEGMENTS).agg(F.sum("users").alias("users"), F.sum("went_on").alias("went_on"))
    rest, rate, everyone = F.col("all_users") - F.col("users"), ratio("went_on", "users"), ratio("all_went_on", "all_users")
    rest_rate = ratio(F.col("all_went_on") - F.col("went_on"), rest)
    spread = F.sqrt(everyone * (1 - everyone) * (ratio(F.lit(1), "users") + ratio(F.lit(1), rest)))
    return groups.join(F.broadcast(whole), "from_stage").select(  # five rows
        "from_stage", *SEGMENTS, "users", "went_on", rate.alias("rate"), rest_rate.alias("rest_rate"),
        (F.col("users") * (rest_rate - rate)).alias("excess_lost"), ratio(rate - rest_rate, spread).alias("z_score"))


def conversion_curve(users: DataFrame, events: DataFrame, payments: DataFrame, statuses: Sequence[str] = SUCCESS_STATUSES) -> DataFrame:
    """Per traffic source and day since signup: the share of signups that has paid by then.

    Users who haven't paid count for the days they had until the data ends, so that recent
    signups don't pull the share down.
    """
    end = F.greatest(events.agg(F.max("event_time")).scalar(), payments.agg(F.max("payment_date")).scalar())
    starts = events.where(F.col("event_type") == "signup").groupBy("user_id").agg(F.min("event_time").alias("start"))
    paid = payments.where(F.col("payment_status").isin(list(statuses))).groupBy("user_id").agg(F.min("payment_date").alias("paid"))
    days = users.select("user_id", "traffic_source").join(starts, "user_id").join(paid, "user_id", "left").select(
        "traffic_source", F.col("paid").isNotNull().cast("int").alias("paid"),
        F.greatest(F.floor(elapsed_seconds("start", F.coalesce("paid", end)) / 86_400), F.lit(0)).cast("int").alias("day"))
    counts = days.groupBy("traffic_source", "day").agg(F.count("*").alias("users"), F.sum("paid").alias("converted"))
    # At most a row for each day of the data and source.
    source = Window.partitionBy("traffic_source")
    at_risk = F.sum("users").over(source.orderBy(F.desc("day")))
    left = counts.withColumn("at_risk", at_risk).where("converted > 0")
    stay = F.product(1 - F.col("converted") / F.col("at_risk")).over(source.orderBy("day"))
    return left.select("traffic_source", "day", "at_risk", "converted", (1 - stay).alias("converted_share"))


# Reference SQL (DuckDB) over the raw views, used by the tests.

_REACHED = ", ".join(f"bool_or(event_type = '{kind}')::INTEGER AS {name}" for name, kind in FUNNEL_STAGES)
_STAGES_SQL = CLEAN_CTES_SQL + f", reached AS (SELECT user_id, {_REACHED} FROM clean_events WHERE user_id IS NOT NULL GROUP BY user_id)"

DASHBOARD_EXTRACT_SQL = _STAGES_SQL + f"""
, paid AS (SELECT user_id, sum(amount::DECIMAL(20,4)) AS revenue FROM clean_payments
           WHERE payment_status IN ('success', 'successful') GROUP BY user_id)
SELECT date_trunc('month', signup_date)::DATE AS signup_month, country, device, traffic_source, plan_type, count(*) AS users,
       {", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name, _ in FUNNEL_STAGES)},
       count(p.user_id) AS ledger_payers, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM clean_users u LEFT JOIN reached USING (user_id) LEFT JOIN paid p USING (user_id)
WHERE u.user_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

DROPOFF_DIAGNOSIS_SQL = _STAGES_SQL + ", steps AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS from_stage, user_id, {b} AS went_on FROM reached WHERE {a} = 1"
    for (a, _), (b, _) in zip(FUNNEL_STAGES, FUNNEL_STAGES[1:])) + """
), base AS (SELECT s.*, country, device, traffic_source, plan_type FROM steps s JOIN clean_users USING (user_id)),
whole AS (SELECT from_stage, count(*) AS n, sum(went_on) AS w FROM base GROUP BY from_stage),
cube AS (
  SELECT from_stage, country, device, traffic_source, plan_type, count(*) AS users, sum(went_on) AS went_on,
         grouping(country) AS gc, grouping(device) AS gd, grouping(traffic_source) AS gt, grouping(plan_type) AS gp
  FROM base GROUP BY from_stage, CUBE (country, device, traffic_source, plan_type)
), rates AS (
  SELECT c.*, n - users AS rest, went_on / users AS rate, (w - went_on) / nullif(n - users, 0) AS rest_rate, w / n AS p
  FROM cube c JOIN whole USING (from_stage)
  WHERE gc + gd + gt + gp < 4 AND (gc = 1 OR country IS NOT NULL) AND (gd = 1 OR device IS NOT NULL)
    AND (gt = 1 OR traffic_source IS NOT NULL) AND (gp = 1 OR plan_type IS NOT NULL)
)
SELECT from_stage, country, device, traffic_source, plan_type, users, went_on::BIGINT AS went_on, rate, rest_rate,
       users * (rest_rate - rate) AS excess_lost,
       (rate - rest_rate) / nullif(sqrt(p * (1 - p) * (1 / users + 1 / nullif(rest, 0))), 0) AS z_score
FROM rates
"""

CONVERSION_CURVE_SQL = CLEAN_CTES_SQL + """
, days AS (
  SELECT traffic_source, p.paid IS NOT NULL AS paid,
         greatest(0, floor(epoch(coalesce(p.paid, greatest((SELECT max(event_time) FROM clean_events), (SELECT max(payment_date) FROM clean_payments))) - s.start) / 86400))::INTEGER AS day
  FROM clean_users u
  JOIN (SELECT user_id, min(event_time) AS start FROM clean_events WHERE event_type = 'signup' GROUP BY user_id) s USING (user_id)
  LEFT JOIN (SELECT user_id, min(payment_date) AS paid FROM clean_payments WHERE payment_status IN ('success', 'successful') GROUP BY user_id) p USING (user_id)
), found AS (SELECT traffic_source, day, count(*) AS converted FROM days WHERE paid GROUP BY ALL),
risk AS (
  SELECT f.traffic_source, f.day, converted, count(*) AS at_risk
  FROM found f JOIN days d ON d.traffic_source IS NOT DISTINCT FROM f.traffic_source AND d.day >= f.day GROUP BY ALL
)
SELECT traffic_source, day, at_risk, converted,
       1 - product(1 - converted / at_risk) OVER (PARTITION BY traffic_source ORDER BY day) AS converted_share
FROM risk
"""
