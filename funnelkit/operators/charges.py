"""Match payment events with charges in the ledger, the closest in time first.

Of all pairs still possible, one whose sides prefer each other to anyone else is right
whatever happens to the others.  All such pairs are matched at once, round after round,
until none is left; a round needs only each row's nearest neighbours in time.

Rows meet in stretches of time as long as the largest gap, so that a user with very many
payments is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.numeric import micros_since_epoch
from funnelkit.operators.cohorts import SUCCESS_STATUSES
from funnelkit.sources.tables import written

LARGEST_GAP = 86_400


def nearest(rows: DataFrame, largest_gap: int = LARGEST_GAP) -> DataFrame:
    """Each row (``user_id``, ``charge``: which side, ``id``, ``at`` in seconds) with the closest row of the other side.

    ``other`` has its ``gap`` and ``id``; of equally close rows the one with the smaller id.
    Rows without one in reach are left out.
    """
    own = F.floor(F.col("at") / largest_gap)
    near = rows.withColumn("own", own).withColumn("part", F.explode(F.array(own - 1, own, own + 1)))
    part = Window.partitionBy("user_id", "part")

    def last(side: bool, order) -> Column:
        # The smallest id comes last among rows of equal time.
        found = F.when(F.col("charge") == side, F.struct("at", "id"))
        return F.last(found, ignorenulls=True).over(part.orderBy(order, F.col("charge") != side, F.desc("id")))

    def reach(before, after) -> Column:
        options = [F.struct(F.abs(F.col("at") - c["at"]).alias("gap"), c["id"].alias("id")) for c in (before, after)]
        return F.array_min(F.filter(F.array(*[F.when(c.isNotNull(), o) for c, o in zip((before, after), options)]), lambda x: x.isNotNull()))

    sides = {f"{when}_{side}": last(side, order) for side in (False, True) for when, order in (("before", F.asc("at")), ("after", F.desc("at")))}
    seen = near.select("*", *[c.alias(n) for n, c in sides.items()]).where("part = own")
    other = F.when(F.col("charge"), reach(F.col("before_False"), F.col("after_False"))).otherwise(reach(F.col("before_True"), F.col("after_True")))
    return seen.select(*rows.columns, other.alias("other")).where(F.col("other.gap") <= largest_gap)


def match_closest(events: DataFrame, charges: DataFrame, largest_gap: int = LARGEST_GAP) -> DataFrame:
    """Pairs (``event_id``, ``payment_id``) of rows (``user_id``, ``id``, ``at``), the closest first.

    Ties go to the smaller event id, then the smaller payment id.
    """
    rows = events.withColumn("charge", F.lit(False)).unionByName(charges.withColumn("charge", F.lit(True))).where("user_id is not null")
    left, pairs = rows, None
    while True:
        left = written(nearest(left, largest_gap), "open-payments")
        if left.isEmpty():
            break
        one = left.where("not charge").select(F.col("id").alias("event_id"), F.col("other.id").alias("payment_id"))
        two = left.where("charge").select(F.col("other.id").alias("event_id"), F.col("id").alias("payment_id"))
        new = written(one.join(two, ["event_id", "payment_id"]), "matched-payments")
        pairs = new if pairs is None else pairs.unionByName(new)
        gone = new.select(F.lit(False).alias("charge"), F.col("event_id").alias("id")).unionByName(new.select(F.lit(True).alias("charge"), F.col("payment_id").alias("id")))
        left = left.drop("other").join(gone, ["charge", "id"], "left_anti").select(*rows.columns)
    return rows.sparkSession.createDataFrame([], "event_id long, payment_id long") if pairs is None else pairs


def charge_matching(events: DataFrame, payments: DataFrame, statuses: Sequence[str] = SUCCESS_STATUSES) -> DataFrame:
    """Each payment success of the event log and each successful charge of the ledger once: matched, or alone."""
    events = events.where("event_type = 'payment_success'")
    payments = payments.where(F.col("payment_status").isin(list(statuses)))
    seconds = lambda c: F.floor(micros_since_epoch(c) / 1_000_000).alias("at")
    pairs = match_closest(events.select("user_id", F.col("event_id").alias("id"), seconds("event_time")),
                          payments.select("user_id", F.col("payment_id").alias("id"), seconds("payment_date")))
    charges = payments.select("payment_id", F.col("user_id").alias("payer"), "amount", "payment_date")
    found = events.join(pairs, "event_id", "left").join(charges, "payment_id", "full")
    result = F.when(F.col("event_id").isNull(), "ledger_only").when(F.col("payment_id").isNull(), "event_only").otherwise("matched")
    gap = F.floor(micros_since_epoch("payment_date") / 1_000_000) - F.floor(micros_since_epoch("event_time") / 1_000_000)
    return found.select("event_id", "payment_id", F.coalesce("user_id", "payer").alias("user_id"), result.alias("result"),
                        gap.alias("gap_seconds"), "event_value", "amount")
