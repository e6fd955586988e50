"""A daily trend of users reaching each funnel stage for the first time, corrected as late events arrive.

Two tables grow with the stream.  One holds the first day of each user and stage; a row is
added only when an event moves it to an earlier day.  The other holds what this does to the
trend: the earlier day gains a user and the later one loses one, added up per day and stage.
Each micro-batch writes both under its own number: a batch that is replayed replaces its
rows, and the trend is the sum of all changes, whatever their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.cleaning import CLEAN_CTES_SQL
from funnelkit.operators.funnel import FUNNEL_STAGES
from funnelkit.session import job_folder
from funnelkit.streaming.common import run_to_end, stream_raw
from funnelkit.streaming.events import append_batch, clean_event_rows, read_stored
from funnelkit.streaming.users import earlier_on_same_ids, id_slot

CHANGES = "day date, stage string, new_users long"
FIRST_DAYS = "user_id long, stage string, day date, before date, id_slot long, batch_id long"


def earlier_first_days(reached: DataFrame, history: DataFrame | None, batch_id: int) -> DataFrame:
    """First days of users at stages that no earlier batch knows, with the day known ``before``, if any."""
    firsts = reached.groupBy("user_id", "stage").agg(F.min("day").alias("day"))
    if history is None:
        return firsts.withColumn("before", F.lit(None).cast("date"))
    known = earlier_on_same_ids(reached, history, batch_id).groupBy("user_id", "stage").agg(F.min("day").alias("before"))
    return firsts.join(known, ["user_id", "stage"], "left").where("before is null or day < before")


def start_stage_entries(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                        max_files_per_trigger: int | None = None, stages: Sequence[tuple[str, str]] = FUNNEL_STAGES):
    names = F.create_map(*[F.lit(x) for name, kind in stages for x in (kind, name)])
    table = f"{out_dir}/first_days"

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        reached = (clean_event_rows(batch)
                   .where(F.col("event_type").isin([kind for _, kind in stages]) & F.col("user_id").isNotNull())
                   .select("user_id", names[F.col("event_type")].alias("stage"), F.to_date("event_time").alias("day")))
        moved = earlier_first_days(reached, read_stored(session, table, FIRST_DAYS), batch_id)
        number = F.lit(batch_id).cast("long")
        append_batch(moved.select("*", id_slot("user_id").alias("id_slot"), number.alias("batch_id")), table, ["id_slot", "batch_id"])

        moved = read_stored(session, table, FIRST_DAYS).where(F.col("batch_id") == batch_id)
        gains = moved.groupBy("day", "stage").agg(F.count("*").alias("new_users"))
        losses = moved.where("before is not null").groupBy(F.col("before").alias("day"), "stage").agg((-F.count("*")).alias("new_users"))
        sums = gains.unionByName(losses).groupBy("day", "stage").agg(F.sum("new_users").alias("new_users"))
        append_batch(sums.withColumn("batch_id", number), f"{out_dir}/stage_entries", ["batch_id"])

    return (stream_raw(spark, source_dir, "app_events", pattern, max_files_per_trigger).writeStream
            .option("checkpointLocation", f"{out_dir}/_checkpoints/entries")
            .foreachBatch(publish)
            .trigger(availableNow=True)
            .start())


def stage_entry_stream(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, then return the trend: new users per day and stage."""
    run_to_end(start_stage_entries(spark, source_dir, out_dir, pattern, max_files_per_trigger))
    changes = spark.read.schema(f"{CHANGES}, batch_id long").parquet(f"{out_dir}/stage_entries")
    return changes.groupBy("day", "stage").agg(F.sum("new_users").alias("new_users")).where("new_users > 0")


def stage_entries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log of ``data_dir`` into the trend in its lasting folder."""
    return stage_entry_stream(spark, data_dir, job_folder(spark, "stage_first_days", data_dir))


# Reference SQL (DuckDB) over the raw views, used by the tests.

_STAGE_NAMES = ", ".join(f"('{kind}', '{name}')" for name, kind in FUNNEL_STAGES)

STAGE_ENTRIES_SQL = CLEAN_CTES_SQL + f"""
, firsts AS (
  SELECT user_id, stage, min(event_time)::DATE AS day
  FROM clean_events JOIN (VALUES {_STAGE_NAMES}) AS s(event_type, stage) USING (event_type)
  WHERE user_id IS NOT NULL GROUP BY user_id, stage
)
SELECT day, stage, count(*) AS new_users FROM firsts GROUP BY day, stage
"""
