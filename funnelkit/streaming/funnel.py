"""A funnel kept up to date while events stream in.

Each (stage type, user) pair is remembered once in the state store
(``dropDuplicates``), the pairs are counted per type by a streaming aggregation,
and every micro-batch publishes the six-row stage table of the current counts.
Repeated or late events of a user change nothing, and a batch that is replayed after a
restart publishes the same table again.  Readers always find a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.funnel import FUNNEL_STAGES, funnel_from_counts
from funnelkit.session import job_folder
from funnelkit.sources.tables import table_path, write_table
from funnelkit.sources.versions import current_version, new_version
from funnelkit.streaming.common import run_to_end, state_on_disk, stream_raw
from funnelkit.streaming.events import clean_event_rows


def start_funnel_stream(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                        max_files_per_trigger: int | None = None, stages=FUNNEL_STAGES):
    raw = stream_raw(spark, source_dir, "app_events", pattern, max_files_per_trigger)
    stage_types = [t for _, t in stages]
    pairs = (clean_event_rows(raw)
             .where(F.col("user_id").isNotNull() & F.col("event_type").isin(stage_types))
             .select("event_type", "user_id")
             .dropDuplicates(["event_type", "user_id"]))
    counts = pairs.groupBy("event_type").agg(F.count("*").alias("users"))

    made: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        with new_version(batch.sparkSession, out_dir, made) as folder:
            write_table(funnel_from_counts(batch.sparkSession, batch, stages), folder, "funnel_stages")

    with state_on_disk(spark):
        return (counts.writeStream.outputMode("complete")
                .option("checkpointLocation", f"{out_dir}/_checkpoints/funnel")
                .foreachBatch(publish)
                .trigger(availableNow=True)
                .start())


def funnel_stage_stream(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, then return the current stage table."""
    run_to_end(start_funnel_stream(spark, source_dir, out_dir, pattern, max_files_per_trigger))
    return spark.read.parquet(table_path(current_version(spark, out_dir), "funnel_stages")).orderBy("stage_order")


def funnel_stages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log of ``data_dir`` into a live funnel in its lasting folder."""
    return funnel_stage_stream(spark, data_dir, job_folder(spark, "funnel_stream", data_dir))
