"""Column types found from all values of a table of texts.

Each value is of one kind: missing, a whole number, another number, a time or other text.
Counting the kinds takes one scan and one row per task, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from funnelkit.functions.parsing import DECIMAL_SHAPE, TIMESTAMP_SHAPE, parse_decimal, parse_timestamp, strip_spaces, whole_text

# Texts that stand for a missing value, by convention of the usual data tools.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                  "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

KINDS = ("missing", "whole_numbers", "decimals", "times", "other_texts")

# A number in digits whose fraction, if any, is zeros.
WHOLE_DIGITS = r"^[+-]?([0-9]+)[.]?0*$|^[+-]?[.]0+$"


def _digits(text: Column) -> Column:
    """Text of the shape above as BIGINT; digits are converted as they are, because a double would round long ones."""
    before = F.substring_index(text, ".", 1)
    return F.when(before.isin("", "+", "-"), F.lit(0)).otherwise(before.try_cast("bigint"))


def _whole(text: Column) -> Column:
    """``parse_whole`` for text without outer white space."""
    number = F.when(text.rlike("[eE]") & text.rlike(DECIMAL_SHAPE), text.try_cast("double"))
    return F.when(text.rlike(WHOLE_DIGITS), _digits(text)).when(
        F.rint(number) == number, number.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_whole(c: Column | str) -> Column:
    """Number text as BIGINT if it has no fraction (``4``, ``4.0``, ``1e3``) and fits; else NULL."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(whole_text(WHOLE_DIGITS)), _digits(text)).otherwise(_whole(strip_spaces(text)))


def _kind(text: Column, missing: Sequence[str]) -> Column:
    """The place in KINDS of a text without outer white space."""
    number = (F.when(_whole(text).isNotNull(), 1)
              .when(F.abs(text.try_cast("double")) < float("inf"), 2).otherwise(4))
    return (F.when(text.isNull() | text.isin(list(missing)), 0)
            .when(text.rlike(DECIMAL_SHAPE), number)
            .when(text.rlike(TIMESTAMP_SHAPE) & text.try_cast("timestamp_ntz").isNotNull(), 3)
            .otherwise(4))


def value_kinds(df: DataFrame, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Per column of a table of texts: how many values are of each kind, and the type that suits all.

    Outer white space is ignored.  Values that are missing suit every type; a column with
    no others is text.
    """
    columns = F.array(*[F.lit(c) for c in df.columns])
    # One value a row: an expression over all columns would be too long for the compiler.
    values = df.unpivot([], [F.col(f"`{c}`") for c in df.columns], "column_name", "value").select("column_name", strip_spaces("value").alias("value"))
    counted = values.select("column_name", _kind(F.col("value"), missing).alias("kind")).groupBy("column_name").agg(
        *[F.count_if(F.col("kind") == i).alias(k) for i, k in enumerate(KINDS)])
    # An empty table still has its columns.
    names = df.sparkSession.range(1).select(F.explode(columns).alias("column_name"))
    counts = names.join(counted, "column_name", "left").fillna(0).orderBy(F.array_position(columns, F.col("column_name")))
    whole, decimals, times, other = (F.col(k) for k in KINDS[1:])
    kind = (F.when((whole + decimals + times + other == 0) | (other > 0), "STRING")
            .when(times == 0, F.when(decimals == 0, "BIGINT").otherwise("DOUBLE"))
            .when(whole + decimals == 0, "TIMESTAMP_NTZ").otherwise("STRING"))
    return counts.select("column_name", kind.alias("inferred_type"), *KINDS)


def convert_inferred(df: DataFrame, columns: Iterable[Row]) -> DataFrame:
    """The table with the types of ``value_kinds``; text columns stay as they are."""
    parse = {"BIGINT": parse_whole, "DOUBLE": parse_decimal, "TIMESTAMP_NTZ": parse_timestamp, "STRING": F.col}
    return df.select(*[parse[c.inferred_type](f"`{c.column_name}`").alias(c.column_name) for c in columns])
