"""Parquet tables stored as ``<folder>/<name>.parquet`` with declared schemas.

Reading with a declared schema skips schema inference and fixes the types the
cleaners expect, so a file written with a narrower type fails loudly instead of
silently changing a result.  Column pruning and filters still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit import schemas
from funnelkit.session import run_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw export (app_users, app_events, ...) with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(folder, name))


def read_clean(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a clean table (users, events, sessions, payments) written by the cleaning job."""
    return spark.read.schema(schemas.CLEAN_TABLES[name]).parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write a table, replacing earlier output, and return its path.

    Overwrite makes a rerun after a failure give the same table with no extra
    rows; the output is a folder of part files.
    """
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read files that any executor can reach instead of repeating
    the work, also after an executor is lost.  The folder is new for each call
    and is removed when the application ends.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    df.write.parquet(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
