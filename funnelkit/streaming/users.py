"""Incremental merge of user-export batches into the clean user table.

The first row seen for a user id (smallest ``load_seq``) decides: if its signup
date parses, the cleaned user is inserted; if not, the user is recorded as
rejected and later rows for that id are ignored.  Every decision is written to
one decision table (cleaned columns plus ``accepted``); the clean user table is
its accepted rows.

Each micro-batch (``foreachBatch``) keeps the first row per id inside the batch,
anti-joins the ids decided by earlier batches, and writes its decisions under its
own ``batch_id`` partition with dynamic overwrite, so a replayed batch replaces its
partial output.  Decisions lie in partitions of neighbouring ids.  Ids are mostly given
out in rising order, so a batch of recent signups reads the decisions on recent ids only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.cleaning import DEVICE_ALIASES, dedup_keep_first
from funnelkit.functions.parsing import parse_decimal, parse_timestamp, strip_spaces
from funnelkit.session import job_folder
from funnelkit.streaming.common import run_to_end, stream_raw
from funnelkit.streaming.events import append_batch, read_stored

CLEAN_USER_COLUMNS = ["user_id", "signup_date", "country", "device", "traffic_source", "age", "plan_type"]
DECISION_SCHEMA = ("user_id long, signup_date timestamp_ntz, country string, device string, "
                   "traffic_source string, age double, plan_type string, accepted boolean, batch_id long, id_slot long")
ID_SLOTS = 1000
"""Partitions of the decisions at most, whatever ids arrive."""


def id_slot(user_id: str) -> Column:
    """The partition of an id: each 2**20 neighbouring ids share one; null ids lie in the first."""
    return F.coalesce(F.pmod(F.shiftright(user_id, 20), F.lit(ID_SLOTS)), F.lit(0)).cast("long")


def earlier_on_same_ids(batch: DataFrame, history: DataFrame, batch_id: int) -> DataFrame:
    """Rows of earlier batches in the partitions that the ids of this batch share; the others aren't read."""
    slots = [row.slot for row in batch.select(id_slot("user_id").alias("slot")).distinct().collect()]  # ID_SLOTS at most
    return history.where((F.col("batch_id") < batch_id) & F.col("id_slot").isin(slots))


def clean_user_rows(raw: DataFrame) -> DataFrame:
    """Per-row user cleaning plus the ``accepted`` decision of that row."""
    device = F.lower(strip_spaces("device"))
    for alias, canonical in DEVICE_ALIASES.items():
        device = F.when(device == alias, F.lit(canonical)).otherwise(device)
    signup = parse_timestamp("signup_date")
    return raw.select(
        "user_id", signup.alias("signup_date"),
        F.upper(strip_spaces("country")).alias("country"), device.alias("device"), "traffic_source",
        parse_decimal("age").alias("age"), F.coalesce(F.col("plan_type"), F.lit("unknown")).alias("plan_type"),
        signup.isNotNull().alias("accepted"),
    )


def new_decisions(batch: DataFrame, history: DataFrame | None, batch_id: int) -> DataFrame:
    """Decisions for the ids of one batch that no earlier batch has decided."""
    firsts = dedup_keep_first(batch, ["user_id"], "load_seq")
    if history is not None:
        decided = earlier_on_same_ids(batch, history, batch_id).select(F.col("user_id").alias("_decided"))
        firsts = firsts.join(decided, firsts["user_id"].eqNullSafe(decided["_decided"]), "left_anti")
    return clean_user_rows(firsts).withColumn("id_slot", id_slot("user_id"))


def start_user_merge(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                     max_files_per_trigger: int | None = None):
    table = f"{out_dir}/decisions_by_id"

    def process(batch: DataFrame, batch_id: int) -> None:
        history = read_stored(batch.sparkSession, table, DECISION_SCHEMA)
        decisions = new_decisions(batch, history, batch_id).withColumn("batch_id", F.lit(batch_id).cast("long"))
        append_batch(decisions, table, ["id_slot", "batch_id"])

    raw = stream_raw(spark, source_dir, "app_users", pattern, max_files_per_trigger)
    return (raw.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{out_dir}/_checkpoints/decisions_by_id")
            .trigger(availableNow=True)
            .start())


def read_merged_users(spark: SparkSession, out_dir: str) -> DataFrame:
    decisions = spark.read.schema(DECISION_SCHEMA).parquet(f"{out_dir}/decisions_by_id")
    return decisions.where("accepted").select(*CLEAN_USER_COLUMNS)


def user_merge_stream(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every available batch, then return the clean user table."""
    run_to_end(start_user_merge(spark, source_dir, out_dir, pattern, max_files_per_trigger))
    return read_merged_users(spark, out_dir)


def users_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the user export of ``data_dir`` into a clean user table in its lasting folder."""
    return user_merge_stream(spark, data_dir, job_folder(spark, "users_merge", data_dir))
