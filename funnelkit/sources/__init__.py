"""Readers and writers: Parquet tables with declared schemas, CSV files and catalog tables."""

from funnelkit.sources.tables import (
    read_clean,
    read_raw,
    table_path,
    write_table,
)
from funnelkit.sources.files import csv_scan_inferred, csv_scan_typed, csv_sink
from funnelkit.sources.catalog import table_create, table_restage, table_retype, table_scan

__all__ = [
    "csv_scan_inferred",
    "csv_scan_typed",
    "csv_sink",
    "read_clean",
    "read_raw",
    "table_create",
    "table_path",
    "table_restage",
    "table_retype",
    "table_scan",
    "write_table",
]
