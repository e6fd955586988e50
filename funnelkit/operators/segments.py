"""Conversion by user segment (device, traffic source, country, plan).

Two flavours exist because the two halves of the original analysis answer the
question differently: ``segment_conversion`` measures event-paid conversion over
all clean users and drops NULL segments; ``signup_conversion`` measures
ledger-paid users against users with a signup event and keeps NULL as a group.
Both reduce each fact table to one row per user before it meets the user table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.numeric import ratio, round_half_even
from funnelkit.operators.cleaning import CLEAN_CTES_SQL
from funnelkit.operators.cohorts import flag_converted

SEGMENT_DIMENSIONS = ("device", "traffic_source", "country")


def _segment_metrics(grouped, key_cols: Sequence[str]) -> list:
    total = F.col("total")
    converted = F.col("converted")
    return [
        *key_cols,
        "total",
        "converted",
        round_half_even(ratio(converted, total) * 100, 1).alias("conv_rate"),
        round_half_even(ratio(total, F.greatest(converted, F.lit(1))), 1).alias("cac_proxy"),
    ]


def segment_conversion(users: DataFrame, paid: DataFrame, by: str) -> DataFrame:
    """Per non-NULL value of ``by``: users, event-paid users, conversion % and a CAC proxy.

    ``conv_rate = converted / total * 100`` and ``cac_proxy = total / max(converted, 1)``,
    both rounded to one decimal half-to-even; ordered by ``conv_rate``.
    """
    flagged = flag_converted(users.where(F.col(by).isNotNull()).select("user_id", by), paid)
    grouped = flagged.groupBy(by).agg(
        F.count("user_id").alias("total"), F.sum("converted").cast("long").alias("converted"))
    return grouped.select(*_segment_metrics(grouped, [by])).orderBy(F.col("conv_rate").asc_nulls_last(), by)


def segment_conversion_by_dimension(users: DataFrame, paid: DataFrame,
                                    dimensions: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """All segment conversions in one pass: each user row is expanded to one
    (dimension, segment) row per dimension and grouped once."""
    flagged = flag_converted(users.select("user_id", *dimensions), paid)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                      for d in dimensions])
    long = flagged.select("user_id", "converted", F.inline(pairs)).where(F.col("segment").isNotNull())
    grouped = long.groupBy("dimension", "segment").agg(
        F.count("user_id").alias("total"), F.sum("converted").cast("long").alias("converted"))
    return grouped.select(*_segment_metrics(grouped, ["dimension", "segment"])).orderBy(
        "dimension", F.col("conv_rate").asc_nulls_last(), "segment")


def signup_conversion(users: DataFrame, events: DataFrame, paid_ledger: DataFrame, by: str) -> DataFrame:
    """Per value of ``by`` (NULL kept): users with a signup event, ledger-paid users, their ratio.

    ``users`` holds one row per user id (as the user cleaner guarantees), so the
    distinct counts are sums of per-user flags.  A payer needs no signup event,
    so the ratio can exceed 1; it is NULL when no user of the group signed up.
    """
    signed = events.where((F.col("event_type") == "signup") & F.col("user_id").isNotNull()) \
        .select("user_id").distinct()
    flagged = flag_converted(users.select("user_id", by), signed, "_signed")
    flagged = flag_converted(flagged, paid_ledger, "_paid")
    grouped = flagged.groupBy(by).agg(
        F.sum("_signed").cast("long").alias("total_users"),
        F.sum("_paid").cast("long").alias("converted_users"),
    )
    return grouped.select(by, "total_users", "converted_users",
                          ratio("converted_users", "total_users").alias("conversion_rate")) \
        .orderBy(F.col("conversion_rate").asc_nulls_last(), F.col(by).asc_nulls_last())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw views, used by the tests.


def _segment_conversion_sql(by: str) -> str:
    return CLEAN_CTES_SQL + f"""
SELECT {by}, total, converted,
       round_even(converted::DOUBLE / NULLIF(total, 0) * 100 * 10, 0) / 10 AS conv_rate,
       round_even(total::DOUBLE / greatest(converted, 1) * 10, 0) / 10 AS cac_proxy
FROM (SELECT u.{by}, count(u.user_id) AS total,
             sum(CASE WHEN p.user_id IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS converted
      FROM clean_users u LEFT JOIN paid_users_events p ON u.user_id = p.user_id
      WHERE u.{by} IS NOT NULL GROUP BY u.{by})
ORDER BY conv_rate
"""


SEGMENT_CONVERSION_DEVICE_SQL = _segment_conversion_sql("device")
SEGMENT_CONVERSION_TRAFFIC_SOURCE_SQL = _segment_conversion_sql("traffic_source")
SEGMENT_CONVERSION_COUNTRY_SQL = _segment_conversion_sql("country")

SEGMENT_CONVERSION_BY_DIMENSION_SQL = "\n UNION ALL \n".join(
    f"SELECT '{d}' AS dimension, {d} AS segment, total, converted, conv_rate, cac_proxy "
    f"FROM ({_segment_conversion_sql(d)})"
    for d in SEGMENT_DIMENSIONS
)
