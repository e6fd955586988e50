"""How users fare after a failed payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.numeric import elapsed_seconds, ratio
from funnelkit.operators.medians import group_medians


def payment_retry_recovery(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per plan: users with a failed payment, how many later paid, and how long that took.

    A user's earliest failure is compared with the earliest success.  Who paid before
    or at the same time counts as already paid; who never paid is lost.  The rate is
    that of the users who still had to pay.
    """
    def first(kind: str) -> Column:
        return F.min(F.when(F.col("event_type") == kind, F.col("event_time")))

    per_user = events.where(F.col("event_type").isin("payment_failed", "payment_success") & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        first("payment_failed").alias("failed_at"), first("payment_success").alias("paid_at")).where("failed_at is not null")
    later = F.col("paid_at") > F.col("failed_at")
    seconds = F.when(later, elapsed_seconds("failed_at", "paid_at")).alias("seconds")
    gaps = per_user.join(users.select("user_id", "plan_type"), "user_id").select("plan_type", "failed_at", "paid_at", seconds)
    counts = gaps.groupBy("plan_type").agg(
        F.count("*").alias("failed_users"),
        F.count_if(F.col("paid_at") <= F.col("failed_at")).alias("already_paid_users"),
        F.count_if(later).alias("recovered_users"),
        F.count_if(F.col("paid_at").isNull()).alias("lost_users"),
        F.avg("seconds").alias("avg_seconds"),
    )
    return counts.join(group_medians(gaps, "plan_type", "seconds"), "plan_type", "left").select(
        "plan_type", "failed_users", "already_paid_users", "recovered_users", "lost_users",
        ratio("recovered_users", F.col("recovered_users") + F.col("lost_users")).alias("recovery_rate"),
        "avg_seconds", F.col("median").alias("median_seconds"))
