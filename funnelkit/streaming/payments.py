"""A ledger summary kept up to date while payments stream in.

Payments are cleaned row by row with the rules of ``clean_payments``, each
payment id is counted once (state store), and a global streaming aggregation
keeps revenue and status counts; each micro-batch publishes the one-row summary anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.numeric import MONEY_TYPE, null_below_zero
from funnelkit.functions.parsing import parse_timestamp, strip_spaces
from funnelkit.operators.cohorts import SUCCESS_STATUSES
from funnelkit.session import job_folder
from funnelkit.sources.tables import table_path, write_table
from funnelkit.sources.versions import current_version, new_version
from funnelkit.streaming.common import run_to_end, state_on_disk, stream_raw


def clean_payment_rows(raw: DataFrame) -> DataFrame:
    """Per-row payment cleaning: parse and require the date, normalise status, null negatives."""
    return (
        raw.withColumn("payment_date", parse_timestamp("payment_date"))
        .where(F.col("payment_date").isNotNull())
        .select("payment_id", "user_id", null_below_zero("amount").alias("amount"),
                F.lower(strip_spaces("status")).alias("payment_status"), "payment_date")
    )


def start_payment_summary(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                          max_files_per_trigger: int | None = None, statuses=SUCCESS_STATUSES):
    raw = stream_raw(spark, source_dir, "app_payments", pattern, max_files_per_trigger)
    ok = F.col("payment_status").isin(list(statuses))
    totals = clean_payment_rows(raw).dropDuplicates(["payment_id"]).agg(
        F.sum(F.coalesce(F.when(ok, F.col("amount")), F.lit(0.0)).cast(MONEY_TYPE)).alias("_revenue"),
        F.count_if(F.col("payment_status") == "failed").alias("failed_payments"),
        F.count_if(F.col("payment_status") == "pending").alias("pending_payments"),
    )

    made: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        summary = batch.select(
            F.col("_revenue").cast("double").alias("total_revenue"),
            F.col("failed_payments").cast("long"), F.col("pending_payments").cast("long"))
        with new_version(batch.sparkSession, out_dir, made) as folder:
            write_table(summary, folder, "payment_status_summary")

    with state_on_disk(spark):
        return (totals.writeStream.outputMode("complete")
                .option("checkpointLocation", f"{out_dir}/_checkpoints/payments")
                .foreachBatch(publish)
                .trigger(availableNow=True)
                .start())


def payment_summary_stream(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, then return the current one-row summary."""
    run_to_end(start_payment_summary(spark, source_dir, out_dir, pattern, max_files_per_trigger))
    return spark.read.parquet(table_path(current_version(spark, out_dir), "payment_status_summary"))


def payment_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger of ``data_dir`` into a live summary in its lasting folder."""
    return payment_summary_stream(spark, data_dir, job_folder(spark, "payments_stream", data_dir))
