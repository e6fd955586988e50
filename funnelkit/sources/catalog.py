"""Catalog tables: declare, restage as text, retype, and scan.

These are the table-management steps of the SQL worksheet, expressed with the
Spark catalog.  Retyping goes through double and ``rint`` so that measures
staged as ``12.0`` or ``2.7`` become the whole numbers 12 and 3, as a
database's float-to-integer conversion would give.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampNTZType

from funnelkit.functions.parsing import blank_to_null, parse_decimal, parse_timestamp, parse_whole_number


def table_create(spark: SparkSession, name: str, schema: StructType, path: str | None = None) -> None:
    """Declare an empty typed Parquet table in the catalog if it does not exist."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def table_restage(df: DataFrame, name: str) -> None:
    """Replace a table by the rows of ``df`` with every column as text.

    The rows are written to a new folder first, so ``df`` may read the old ones.  A table
    that was staged before is then turned to that folder in one step: readers always find
    the old rows or the new ones.  Only a table with other columns has to be dropped for it.
    """
    spark = df.sparkSession
    texts = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    new = uuid.uuid4().hex
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == texts.dtypes:
        place = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first().data_type
        folder = f"{re.sub('_[0-9a-f]{32}$', '', place)}_{new}"
        texts.write.parquet(folder)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
        return
    texts.write.saveAsTable(f"{name}_{new}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {name}_{new} RENAME TO {name}")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a catalog table."""
    return spark.table(name)


def retype_column(c: str, kind) -> F.Column:
    """Convert staged text to the target type strictly: NULL when it does not convert."""
    text = blank_to_null(c)
    if isinstance(kind, LongType):
        return parse_whole_number(text)
    if isinstance(kind, IntegerType):
        return F.rint(parse_decimal(text)).try_cast("int")
    if isinstance(kind, TimestampNTZType):
        return parse_timestamp(text)
    return text.try_cast(kind)


def table_retype(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert an all-text table to ``schema``; values that do not convert become NULL."""
    return df.select(*[retype_column(f.name, f.dataType).alias(f.name) for f in schema.fields])
