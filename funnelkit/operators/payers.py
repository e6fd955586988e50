"""How long users keep paying, and what moves revenue from month to month.

Payments are first reduced to one row per user and month, so a user with very many
payments costs no more than others in what follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.numeric import MONEY_TYPE, ratio
from funnelkit.operators.cleaning import CLEAN_CTES_SQL
from funnelkit.operators.cohorts import SUCCESS_STATUSES


def paying_months(payments: DataFrame, statuses: Sequence[str] = SUCCESS_STATUSES) -> DataFrame:
    """Per user and calendar month (a number that rises by one a month) with a successful payment: what they paid."""
    paid = payments.where(F.col("payment_status").isin(list(statuses)) & F.col("user_id").isNotNull())
    month = (F.year("payment_date") * 12 + F.month("payment_date") - 1).alias("month")
    return paid.groupBy("user_id", month).agg(F.coalesce(F.sum(F.col("amount").cast(MONEY_TYPE)), F.lit(0).cast(MONEY_TYPE)).alias("paid"))


def first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def payer_cohort_retention(payments: DataFrame) -> DataFrame:
    """Per month of first payment and month since: who still pays, their share of the cohort and the revenue they bring."""
    months = paying_months(payments).withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    found = months.groupBy("cohort", "month").agg(F.count("*").alias("active_users"), F.sum("paid").cast("double").alias("revenue"))
    # Everyone pays in the first month of their cohort.
    cohort = F.first("active_users").over(Window.partitionBy("cohort").orderBy("month"))
    return found.withColumn("cohort_users", cohort).select(
        first_day(F.col("cohort")).alias("cohort_month"), (F.col("month") - F.col("cohort")).cast("int").alias("month_number"),
        "cohort_users", "active_users", ratio("active_users", "cohort_users").alias("retention"), "revenue")


def revenue_movement(payments: DataFrame) -> DataFrame:
    """Per month: revenue, that of the month before, and the movements that lead from one to the other.

    A user's month is compared with their paying months next to it.  Who doesn't pay the
    month after is lost then, unless the data ends first.
    """
    months = paying_months(payments)
    by_user = Window.partitionBy("user_id").orderBy("month")
    before, paid_before, after = F.lag("month").over(by_user), F.lag("paid").over(by_user), F.lead("month").over(by_user)
    steps = months.select("month", "paid", before.alias("before"), paid_before.alias("paid_before"), after.alias("after"))
    went_on = F.coalesce(F.col("before") == F.col("month") - 1, F.lit(False))
    change = F.when(went_on, F.col("paid") - F.col("paid_before"))
    nothing = F.lit(0).cast(MONEY_TYPE)
    here = steps.select(
        "month", F.lit(1).alias("payers"), F.col("paid").alias("revenue"),
        F.when(F.col("before").isNull(), F.col("paid")).alias("new_revenue"),
        F.when(F.col("before").isNotNull() & ~went_on, F.col("paid")).alias("returned_revenue"),
        F.when(change > 0, change).alias("expansion"), F.when(change < 0, -change).alias("contraction"), nothing.alias("lost_revenue"))
    left = steps.where(~F.coalesce(F.col("after") == F.col("month") + 1, F.lit(False))).select(
        (F.col("month") + 1).alias("month"), F.lit(0).alias("payers"), *[nothing.alias(c) for c in ("revenue", "new_revenue", "returned_revenue", "expansion", "contraction")],
        F.col("paid").alias("lost_revenue"))
    sums = here.unionByName(left).groupBy("month").agg(
        F.sum("payers").alias("payers"), *[F.sum(c).alias(c) for c in here.columns if c not in ("month", "payers")])
    ends = months.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("month"))
    # One row a month from here on, so a single window over all of them stays small.
    order = Window.orderBy("month")
    filled = calendar.join(sums, "month", "left").fillna(0)
    money = lambda c: F.col(c).cast("double").alias(c)
    return filled.select(
        first_day(F.col("month")).alias("month"), "payers", F.coalesce(F.lag("revenue").over(order).cast("double"), F.lit(0.0)).alias("previous_revenue"),
        *[money(c) for c in ("new_revenue", "returned_revenue", "expansion", "contraction", "lost_revenue", "revenue")])


# Reference SQL (DuckDB) over the raw views, used by the tests.

_MONTHS_SQL = CLEAN_CTES_SQL + """
, months AS (
  SELECT user_id, date_trunc('month', payment_date)::DATE AS month, coalesce(sum(amount::DECIMAL(20,4)), 0) AS paid
  FROM clean_payments WHERE payment_status IN ('success', 'successful') AND user_id IS NOT NULL GROUP BY ALL
)
"""

PAYER_COHORT_RETENTION_SQL = _MONTHS_SQL + """
, cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS month_number, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS retention, sum(paid)::DOUBLE AS revenue
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
"""

REVENUE_MOVEMENT_SQL = _MONTHS_SQL + """
, calendar AS (SELECT unnest(generate_series((SELECT min(month) FROM months), (SELECT max(month) FROM months), INTERVAL 1 MONTH))::DATE AS month),
firsts AS (SELECT user_id, min(month) AS first FROM months GROUP BY user_id),
pairs AS (
  SELECT c.month, f.first, n.paid AS now, b.paid AS before
  FROM calendar c CROSS JOIN firsts f
  LEFT JOIN months n ON n.user_id = f.user_id AND n.month = c.month
  LEFT JOIN months b ON b.user_id = f.user_id AND b.month = c.month - INTERVAL 1 MONTH
)
SELECT month, count(now) AS payers, coalesce(sum(before), 0)::DOUBLE AS previous_revenue,
       coalesce(sum(now) FILTER (month = first), 0)::DOUBLE AS new_revenue,
       coalesce(sum(now) FILTER (month > first AND before IS NULL), 0)::DOUBLE AS returned_revenue,
       coalesce(sum(now - before) FILTER (now > before), 0)::DOUBLE AS expansion,
       coalesce(sum(before - now) FILTER (now < before), 0)::DOUBLE AS contraction,
       coalesce(sum(before) FILTER (now IS NULL), 0)::DOUBLE AS lost_revenue,
       coalesce(sum(now), 0)::DOUBLE AS revenue
FROM pairs GROUP BY month
"""
