"""CSV sources and sinks that give back exactly what was written.

Plain CSV can't tell NULL from an empty text, and a line break inside a text keeps a
file from being split among tasks.  So texts are written with two-character codes, as
database dumps do: NULL is ``\\N``, and a backslash, a line break or a null character in
a text is a backslash and one more character.  A row is then always one line, and files
of any size are read in parallel.  Numbers and times are written with all their digits.

``plain=True`` reads the files of other programs instead, where quoted texts may go over
several lines and nothing between two commas is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from funnelkit.sources.inference import MISSING_TOKENS, convert_inferred, value_kinds

NULL_CODE = "\\N"
# The backslash comes first and is decoded last, so that no code is taken for another.
TEXT_CODES = (("\\", "\\/"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0"))
LAYOUT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _encoded(c: Column) -> Column:
    for text, code in TEXT_CODES:
        c = F.replace(c, F.lit(text), F.lit(code))
    return c


def _decoded(c: Column) -> Column:
    text = c
    for plain, code in reversed(TEXT_CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return F.when(c.contains("\\"), text).otherwise(c)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, replacing earlier output (a folder of parts)."""
    columns = [_encoded(F.col(f.name)) if isinstance(f.dataType, StringType) else F.col(f.name).cast("string")
               for f in df.schema.fields]
    texts = df.select(*[c.alias(f.name) for c, f in zip(columns, df.schema.fields)])
    # Quotes keep a line of white space alone from being skipped as empty.
    texts.write.options(**LAYOUT, nullValue=NULL_CODE, quoteAll=True).mode("overwrite").csv(path)


def csv_scan_text(spark: SparkSession, path: str, names: list[str] | None = None, plain: bool = False) -> DataFrame:
    """Read a CSV with a header, every column as text; without ``names`` the header gives them."""
    options = LAYOUT | ({"multiLine": True} if plain else {"nullValue": NULL_CODE})
    names = names or spark.read.options(**options).csv(path).columns
    texts = StructType([StructField(n, StringType()) for n in names])
    df = spark.read.options(**options, enforceSchema=False).schema(texts).csv(path)
    return df if plain else df.select(*[_decoded(F.col(n)).alias(n) for n in names])


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType, plain: bool = False) -> DataFrame:
    """Read a CSV with a header against a declared schema; unparseable values become NULL."""
    df = csv_scan_text(spark, path, schema.fieldNames(), plain)
    return df.select(*[F.col(f.name) if isinstance(f.dataType, StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def csv_scan_inferred(spark: SparkSession, path: str, null_tokens=MISSING_TOKENS, plain: bool = False) -> DataFrame:
    """Read a CSV with a header, each column with the type that all its values allow.

    One aggregation over the files finds the types.  Marks of missing values don't count
    against a type and are NULL in number and time columns; text columns keep every text.
    """
    df = csv_scan_text(spark, path, plain=plain)
    return convert_inferred(df, value_kinds(df, null_tokens).collect())
