"""Jobs that hand tables over as CSV files and take them in again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit import schemas
from funnelkit.operators.quality import column_profile
from funnelkit.plans.cleaned import CleanTables
from funnelkit.session import job_folder
from funnelkit.sources.files import csv_scan_text, csv_scan_typed, csv_sink
from funnelkit.sources.inference import KINDS, convert_inferred, value_kinds
from funnelkit.sources.tables import read_raw, write_table
from funnelkit.sources.versions import new_version


def hand_over(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table to ``<folder>/<name>.csv`` and profile what a reader with the declared types gets back."""
    back = {}
    for name, df in tables.items():
        csv_sink(df, f"{folder}/{name}.csv")
        back[name] = csv_scan_typed(df.sparkSession, f"{folder}/{name}.csv", df.schema)
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in back.items()])


def csv_handoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exports of ``data_dir``, hand the four tables over as CSV files and profile the files."""
    t = CleanTables(spark, data_dir)
    with new_version(spark, job_folder(spark, "csv_handoff", data_dir)) as folder:
        return hand_over({"users": t.users, "events": t.events, "sessions": t.sessions, "payments": t.payments}, folder)


def take_in(spark: SparkSession, files: dict[str, str], out_dir: str, plain: bool = False) -> DataFrame:
    """Read CSV files without declared types, write each as a typed table and show what its columns hold.

    ``files`` names the path of each table.  One scan finds the types of all columns of a
    table, a second one converts them.  The counts, a row for each column, stand in the way
    of a narrower type where they aren't 0.
    """
    found = []
    for name, path in files.items():
        texts = csv_scan_text(spark, path, plain=plain)
        columns = value_kinds(texts).collect()
        write_table(convert_inferred(texts, columns), out_dir, name)
        found += [(name, *c) for c in columns]
    counts = ", ".join(f"{k} bigint" for k in KINDS)
    return spark.createDataFrame(found, f"table_name string, column_name string, inferred_type string, {counts}")


def raw_csv_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the raw exports of ``data_dir`` as CSV files and take them in again without declared types."""
    with new_version(spark, job_folder(spark, "csv_intake", data_dir)) as folder:
        files = {name: f"{folder}/csv/{name}" for name in schemas.RAW_TABLES}
        for name, path in files.items():
            csv_sink(read_raw(spark, data_dir, name), path)
        return take_in(spark, files, folder)
