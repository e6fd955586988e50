"""Exact medians without gathering a table's values in one task.

Spark's exact ``median`` merges one counter per distinct value in its final
task, which is unbounded for continuous data.  Here one scan is enough:

1. rows are counted per distinct value, combined before the shuffle;
2. these counts are added up per value range.  Ranges are narrow (a fixed share
   of the value they hold), so a column has a bounded number of them, and running
   totals over them show which one or two hold the middle ranks;
3. only the distinct values inside those ranges are ranked, and the one or two
   middle values are read off (their mean for an even count).

Steps 2 and 3 read the same shuffled counts, so the input isn't read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 10_000
"""Ranges a value's growth by a factor of e is cut into: more ranges hold fewer values each."""


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("_v").isNotNull())


def _value_range(value: Column, ranges: int) -> Column:
    """Number of the range of a value; never falls as values rise, NaN is above all."""
    number = F.floor(F.signum(value) * F.log1p(F.abs(value)) * ranges)
    # Never NULL: a filter for it would change the plan of the counts, and Spark would compute them twice.
    return F.when(F.isnan(value), F.lit(2**63 - 1)).otherwise(F.coalesce(number, F.lit(0)))


def _long_medians(values: DataFrame, ranges: int) -> DataFrame:
    """Exact median of ``_v`` per ``_col`` of a long (``_col``, ``_v``) frame: rows (``_col``, ``_m``).

    The middle ranges are broadcast, at most two per key, so the keys must be a small
    fixed set (column names, funnel stages), never a key that grows with the data.
    """
    counts = values.groupBy("_col", "_v").agg(F.count("*").alias("_c")).withColumn("_range", _value_range(F.col("_v"), ranges))

    whole = Window.partitionBy("_col")
    totals = counts.groupBy("_col", "_range").agg(F.sum("_c").alias("_n"))
    totals = totals.select("_col", "_range", "_n", F.sum("_n").over(whole).alias("_all"),
                           F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"))
    middle = totals.select(
        "_col", "_range", (F.col("_upto") - F.col("_n")).alias("_below"), "_upto",
        F.floor((F.col("_all") - 1) / 2).alias("_k1"), F.floor(F.col("_all") / 2).alias("_k2"),
    ).where((F.col("_upto") > F.col("_k1")) & (F.col("_below") <= F.col("_k2"))).drop("_upto")

    inside = counts.join(F.broadcast(middle), ["_col", "_range"])
    running = Window.partitionBy("_col", "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_upto", F.sum("_c").over(running) + F.col("_below"))
    middles = ranked.groupBy("_col").agg(
        F.min_by("_v", F.when(F.col("_upto") > F.col("_k1"), F.col("_upto"))).alias("_a"),
        F.min_by("_v", F.when(F.col("_upto") > F.col("_k2"), F.col("_upto"))).alias("_b"),
    )
    return middles.select("_col", ((F.col("_a") + F.col("_b")) / 2).alias("_m"))


def exact_medians(df: DataFrame, cols: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """One row with the exact median of each column (NULLs skipped; NULL without values)."""
    cols = list(cols)
    per_col = _long_medians(_long_values(df, cols), ranges)
    return per_col.agg(*[F.max(F.when(F.col("_col") == c, F.col("_m"))).alias(c) for c in cols])


def group_medians(df: DataFrame, group: str, value: str, ranges: int = RANGES) -> DataFrame:
    """Exact median of ``value`` per value of ``group`` (NULL values skipped): rows (group, median).

    Meant for a small, fixed set of groups such as funnel stages: the middle
    ranges of each group travel to every task.  Groups without a value get no row.
    """
    values = df.select(F.col(group).alias("_col"), F.col(value).cast("double").alias("_v")).where(
        F.col("_col").isNotNull() & F.col("_v").isNotNull())
    return _long_medians(values, ranges).select(F.col("_col").alias(group), F.col("_m").alias("median"))
