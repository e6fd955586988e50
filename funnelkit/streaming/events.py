"""Continuous cleaning of the event log.

Rows are parsed and filtered by the batch rules of ``clean_events`` as they
arrive.  A row equal in (user, raw type, parsed time) to one already kept is
dropped however late it comes, and within a micro-batch the smallest event id
wins, exactly as in the batch cleaner.

Each micro-batch runs as a batch job (``foreachBatch``):

1. keep-first dedup inside the batch (a map-side combined aggregation);
2. anti-join against the keys already in the clean table.  The table is
   partitioned by the month of the event time, and the key contains the event
   time, so only the months present in the batch are read (partition pruning
   through a semi-join on the batch's months) — the cost follows the batch and
   its months, not the whole history;
3. append the survivors under a ``batch_id`` partition with dynamic overwrite,
   so a batch replayed after a failure replaces its own partial output.

Rows of batch ids at or above the current one are ignored in step 2, which
makes the replay see the same history as the first attempt.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.numeric import null_below_zero
from funnelkit.functions.parsing import parse_timestamp
from funnelkit.operators.cleaning import EVENT_KEY, VALID_EVENT_TYPES, dedup_keep_first
from funnelkit.session import job_folder
from funnelkit.streaming.common import run_to_end, stream_raw

CLEAN_EVENT_COLUMNS = ["event_id", "user_id", "event_type", "event_time", "event_value"]
STORED_EVENT_SCHEMA = ("event_id long, user_id long, event_type string, event_time timestamp_ntz, "
                       "event_value double, batch_id long, event_month date")


def clean_event_rows(raw: DataFrame) -> DataFrame:
    """The per-row part of event cleaning: parse, drop timeless and invalid rows, null negatives."""
    return (
        raw.withColumn("event_time", parse_timestamp("event_time"))
        .where(F.col("event_time").isNotNull() & F.col("event_type").isin(list(VALID_EVENT_TYPES)))
        .withColumn("event_value", null_below_zero("event_value"))
        .select(*CLEAN_EVENT_COLUMNS)
    )


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A table written by a streaming job so far, or None before its first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Write one micro-batch's rows, replacing only the partitions this batch writes.

    Rows of a partition are brought together first, so that a batch leaves few files in
    each one; a partition with very many rows is still written by several tasks.
    """
    (df.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def new_clean_events(batch: DataFrame, history: DataFrame | None, batch_id: int) -> DataFrame:
    """Rows of one raw batch that the clean table does not hold yet."""
    winners = dedup_keep_first(clean_event_rows(batch), list(EVENT_KEY), "event_id") \
        .withColumn("event_month", F.trunc(F.to_date("event_time"), "month"))
    if history is None:
        return winners
    months = F.broadcast(winners.select("event_month").distinct())  # a row for each month of the batch
    seen = history.where(F.col("batch_id") < batch_id).join(months, "event_month", "left_semi") \
        .select(*[F.col(k).alias(f"_seen_{k}") for k in EVENT_KEY])
    match = [winners[k].eqNullSafe(seen[f"_seen_{k}"]) for k in EVENT_KEY]
    return winners.join(seen, match, "left_anti")


def start_event_cleaning(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                         max_files_per_trigger: int | None = None):
    """Start the cleaning stream; clean rows are appended to ``<out_dir>/events``."""
    table = f"{out_dir}/events"

    def process(batch: DataFrame, batch_id: int) -> None:
        history = read_stored(batch.sparkSession, table, STORED_EVENT_SCHEMA)
        new = new_clean_events(batch, history, batch_id).withColumn("batch_id", F.lit(batch_id).cast("long"))
        append_batch(new, table, ["batch_id", "event_month"])

    raw = stream_raw(spark, source_dir, "app_events", pattern, max_files_per_trigger)
    return (raw.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/events")
            .trigger(availableNow=True)
            .start())


def read_clean_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(STORED_EVENT_SCHEMA).parquet(f"{out_dir}/events").select(*CLEAN_EVENT_COLUMNS)


def clean_event_stream(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, then return the clean event table."""
    run_to_end(start_event_cleaning(spark, source_dir, out_dir, pattern, max_files_per_trigger))
    return read_clean_events(spark, out_dir)


def events_stream_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log of ``data_dir`` through the cleaner into its lasting folder."""
    return clean_event_stream(spark, data_dir, job_folder(spark, "events_stream", data_dir))
