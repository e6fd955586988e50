"""A follow-up list of users who began to pay but have not succeeded, kept up to date while events stream in.

Payment events are kept in a table that grows with the stream, partitioned by neighbouring
users.  A micro-batch adds its own and works out the entries of its users from all they ever
did: repeated deliveries count once, and a success takes a user off the list for good,
whatever arrives later.

Every micro-batch publishes the list anew: earlier rows of users without news, and the
new rows of the others.  A batch that is replayed after a restart gives the same list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.cleaning import CLEAN_CTES_SQL, EVENT_KEY, dedup_keep_first
from funnelkit.session import job_folder
from funnelkit.sources.tables import table_path, write_table
from funnelkit.sources.versions import current_version, new_version
from funnelkit.streaming.common import run_to_end, stream_raw
from funnelkit.streaming.events import CLEAN_EVENT_COLUMNS, append_batch, clean_event_rows, read_stored
from funnelkit.streaming.users import earlier_on_same_ids, id_slot

ATTEMPT, FAILURE, SUCCESS = "payment_initiated", "payment_failed", "payment_success"
LIST = ("user_id long, first_initiated timestamp_ntz, last_initiated timestamp_ntz, attempts long, failures long, "
        "last_value double")
PAYMENT_EVENTS = ("event_id long, user_id long, event_type string, event_time timestamp_ntz, event_value double, "
                  "id_slot long, batch_id long")


def open_checkouts(payments: DataFrame) -> DataFrame:
    """The list that follows from all payment events of some users; of repeated deliveries the smallest id counts."""
    events = dedup_keep_first(payments.select(*CLEAN_EVENT_COLUMNS), list(EVENT_KEY), "event_id")
    attempted = F.when(F.col("event_type") == ATTEMPT, F.col("event_time"))
    return events.groupBy("user_id").agg(
        F.min(attempted).alias("first_initiated"), F.max(attempted).alias("last_initiated"), F.count(attempted).alias("attempts"),
        F.count_if(F.col("event_type") == FAILURE).alias("failures"), F.max_by("event_value", attempted).alias("last_value"),
        F.count_if(F.col("event_type") == SUCCESS).alias("successes"),
    ).where("attempts > 0 and successes = 0").drop("successes")


def start_open_checkouts(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                         max_files_per_trigger: int | None = None):
    table = f"{out_dir}/payment_events"
    made: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = clean_event_rows(batch).where(F.col("event_type").isin(ATTEMPT, FAILURE, SUCCESS) & F.col("user_id").isNotNull())
        append_batch(arrived.select("*", id_slot("user_id").alias("id_slot"), F.lit(batch_id).cast("long").alias("batch_id")),
                     table, ["id_slot", "batch_id"])

        history = read_stored(session, table, PAYMENT_EVENTS)
        payments = history.where(F.col("batch_id") == batch_id)
        earlier = current_version(session, out_dir)
        if earlier:
            users = payments.select("user_id").distinct()
            before = earlier_on_same_ids(payments, history, batch_id).join(users, "user_id", "left_semi")
            unchanged = read_open_checkouts(session, earlier).join(users, "user_id", "left_anti")
            new = open_checkouts(payments.unionByName(before)).unionByName(unchanged)
        else:
            new = open_checkouts(payments)
        with new_version(session, out_dir, made) as folder:
            write_table(new, folder, "open_checkouts")

    return (stream_raw(spark, source_dir, "app_events", pattern, max_files_per_trigger).writeStream
            .option("checkpointLocation", f"{out_dir}/_checkpoints/checkouts")
            .foreachBatch(publish)
            .trigger(availableNow=True)
            .start())


def read_open_checkouts(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema(LIST).parquet(table_path(version, "open_checkouts"))


def open_checkout_stream(spark: SparkSession, source_dir: str, out_dir: str, pattern: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, then return the current list."""
    run_to_end(start_open_checkouts(spark, source_dir, out_dir, pattern, max_files_per_trigger))
    return read_open_checkouts(spark, current_version(spark, out_dir))


def open_checkouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log of ``data_dir`` into the list in its lasting folder."""
    return open_checkout_stream(spark, data_dir, job_folder(spark, "payment_follow_up", data_dir))


# Reference SQL (DuckDB) over the raw views, used by the tests.

OPEN_CHECKOUTS_SQL = CLEAN_CTES_SQL + """
SELECT user_id,
       min(event_time) FILTER (event_type = 'payment_initiated') AS first_initiated,
       max(event_time) FILTER (event_type = 'payment_initiated') AS last_initiated,
       count(*) FILTER (event_type = 'payment_initiated') AS attempts,
       count(*) FILTER (event_type = 'payment_failed') AS failures,
       arg_max_null(event_value, event_time) FILTER (event_type = 'payment_initiated') AS last_value
FROM clean_events
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(*) FILTER (event_type = 'payment_success') = 0 AND attempts > 0
"""
