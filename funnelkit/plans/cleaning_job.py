"""The cleaning job: raw exports in, clean tables and a quality scorecard out.

Each clean table is written with overwrite, so rerunning after a failure
replaces partial output and never adds rows.  The "after" side of the quality
reports is measured on the written tables, which also cuts the lineage the
scorecard depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit import schemas
from funnelkit.operators import cleaning, quality
from funnelkit.session import job_folder
from funnelkit.sources.files import csv_scan_typed
from funnelkit.sources.tables import read_clean, read_raw, write_table
from funnelkit.sources.versions import current_version, new_version


def read_export(spark: SparkSession, raw_dir: str, name: str, raw_format: str = "parquet") -> DataFrame:
    """One raw export with its declared schema, stored as ``<name>.parquet`` or ``<name>.csv``."""
    if raw_format == "csv":
        return csv_scan_typed(spark, f"{raw_dir.rstrip('/')}/{name}.csv", schemas.RAW_TABLES[name])
    return read_raw(spark, raw_dir, name)


def clean_tables(spark: SparkSession, raw_dir: str, out_dir: str, raw_format: str = "parquet") -> DataFrame:
    """Clean the four raw exports of ``raw_dir`` into ``out_dir`` and return the scorecard.

    Reads Parquet or CSV exports (``raw_format``) and writes ``users``,
    ``events``, ``sessions`` and ``payments`` as Parquet tables.
    """
    raw_users = read_export(spark, raw_dir, "app_users", raw_format)
    raw_events = read_export(spark, raw_dir, "app_events", raw_format)
    write_table(cleaning.clean_users(raw_users), out_dir, "users")
    write_table(cleaning.clean_events(raw_events), out_dir, "events")
    write_table(cleaning.clean_sessions(read_export(spark, raw_dir, "app_sessions", raw_format)), out_dir, "sessions")
    write_table(cleaning.clean_payments(read_export(spark, raw_dir, "app_payments", raw_format)), out_dir, "payments")
    return quality.quality_scorecard({
        "users": quality.users_quality(raw_users, read_clean(spark, out_dir, "users")),
        "events": quality.events_quality(raw_events, read_clean(spark, out_dir, "events")),
    })


def raw_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``data_dir`` and publish the four tables together in the job's lasting folder under the shared checkpoint folder."""
    with new_version(spark, job_folder(spark, "clean", data_dir)) as folder:
        return clean_tables(spark, data_dir, folder)


def published_clean_tables(spark: SparkSession, data_dir: str) -> str:
    """The folder of the clean tables that the cleaning job last published for ``data_dir``; runs it if it never has."""
    base = job_folder(spark, "clean", data_dir)
    if not current_version(spark, base):
        raw_cleaning_job(spark, data_dir)
    return current_version(spark, base)
