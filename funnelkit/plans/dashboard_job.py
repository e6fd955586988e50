"""Write the table behind the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators.dashboard import dashboard_extract
from funnelkit.plans.cleaned import CleanTables
from funnelkit.session import job_folder
from funnelkit.sources.tables import write_table
from funnelkit.sources.versions import new_version


def dashboard_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract of ``data_dir`` and publish it in place of any earlier one."""
    t = CleanTables(spark, data_dir)
    extract = dashboard_extract(t.users, t.events, t.payments)
    with new_version(spark, job_folder(spark, "dashboard", data_dir)) as folder:
        return spark.read.schema(extract.schema).parquet(write_table(extract, folder, "dashboard_extract"))
