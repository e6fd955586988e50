"""Numeric helpers: NumPy-style rounding, guarded ratios and exact money sums."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is added as a decimal so totals do not depend on row order or partitioning.
MONEY_TYPE = "decimal(20,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale by 10**digits, round half to even, scale back (the NumPy rule).

    Spark's ``round`` rounds half up on the decimal value and ``bround`` rounds
    the decimal representation, so neither reproduces this formula.
    """
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator in double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def non_negative(c: Column | str) -> Column:
    """Keep values at or above zero; negative values and NaN become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (c >= 0), c)


def exact_sum(c: Column | str) -> Column:
    """Sum of a money column as a decimal, returned as double; NULL if nothing to add."""
    return F.sum(_col(c).cast(MONEY_TYPE)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of a money column from an exact decimal sum and a count."""
    c = _col(c)
    return F.try_divide(F.sum(c.cast(MONEY_TYPE)).cast("double"), F.count(c).cast("double"))


def null_below_zero(c: Column | str) -> Column:
    """Values below zero become NULL; zero, NULL and everything else stay."""
    c = _col(c)
    return F.when(~(c < 0), c)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` (zone-less timestamps) as a double, fractions kept.

    Subtracting the timestamps gives a day-time interval that no time zone
    touches; ``timestamp_diff`` would step through the session time zone and
    lose or gain an hour across a daylight-saving change.
    """
    return _seconds_interval(start, end).cast("double")


def micros_since_epoch(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, exact and zone-free."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (_seconds_interval(epoch, c) * F.lit(1_000_000)).cast("long")


def _seconds_interval(start: Column | str, end: Column | str) -> Column:
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(38,6)")


def approx_distinct(column: str, rsd: float) -> Column:
    """Aggregate: estimated number of distinct non-NULL values, with a relative error of about ``rsd``.

    A sketch of fixed size.  ``approx_count_distinct`` keeps its registers as
    hundreds of aggregation columns at this precision, which costs more than the count.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(0.84 / rsd))))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, registers)), F.lit(0)).cast("double")
