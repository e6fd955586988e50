"""Load the raw exports into tables whose keys hold, and account for every row that doesn't get in.

Each raw row has one outcome: the cleaning rule that drops it, the key that it lacks,
repeats or refers to in vain, or ``loaded``.  The four tables and their rejects are one
version: readers see all of it or none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.parsing import parse_timestamp
from funnelkit.operators import cleaning
from funnelkit.operators.quality import unknown_keys
from funnelkit.session import job_folder
from funnelkit.sources.tables import read_clean, read_raw, write_table, written
from funnelkit.sources.versions import new_version

LOADED = "loaded"


def _later(order: str, *keys: str) -> Column:
    """Whether another row comes first among those equal in ``keys``; rows pass one at a time, so a key may have any number."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order)) > 1


def judge_users(raw: DataFrame) -> DataFrame:
    """The raw users with the ``outcome`` of each; NULL for those to load."""
    rows = raw.withColumn("_later", _later("load_seq", "user_id"))
    outcome = F.when(F.col("_later"), "repeated").when(parse_timestamp("signup_date").isNull(), "invalid_time")
    return rows.withColumn("outcome", outcome.when(F.col("user_id").isNull(), "missing_key")).drop("_later")


def judge_events(raw: DataFrame) -> DataFrame:
    rows = raw.withColumn("_time", parse_timestamp("event_time")).withColumn("_later", _later("event_id", "user_id", "event_type", "_time"))
    valid = F.coalesce(F.col("event_type").isin(list(cleaning.VALID_EVENT_TYPES)), F.lit(False))
    outcome = F.when(F.col("_time").isNull(), "invalid_time").when(F.col("_later"), "repeated").when(~valid, "invalid_type")
    return rows.withColumn("outcome", outcome).drop("_time", "_later")


def judge_dated(raw: DataFrame, time: str) -> DataFrame:
    """Sessions and payments: cleaning drops only those without a valid time."""
    return raw.withColumn("outcome", F.when(parse_timestamp(time).isNull(), "invalid_time"))


def split_by_key(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows that each have a key of their own, and the others with the ``outcome`` of each.

    Keys are counted by themselves.  Only rows whose key repeats are brought together and
    sorted; the others, mostly nearly all, stay where they are.
    """
    keyed = rows.where(F.col(key).isNotNull())
    repeated = written(keyed.groupBy(key).count().where("count > 1").select(key), "repeated-keys")
    # Written, so that all later steps agree on the row that has the key.
    shared = written(keyed.join(repeated, key, "left_semi").withColumn("outcome", F.when(_later(key, key), "repeated_key")), "shared-keys")
    missing = rows.where(F.col(key).isNull()).withColumn("outcome", F.lit("missing_key"))
    return (keyed.join(repeated, key, "left_anti").unionByName(shared.where("outcome is null")),
            missing.unionByName(shared.where("outcome is not null")))


def split_by_user(rows: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``users`` or of no user, and the others with their ``outcome``."""
    unknown = written(unknown_keys(rows, users), "unknown-users")
    return (rows.join(unknown, "user_id", "left_anti"),
            rows.join(unknown, "user_id", "left_semi").withColumn("outcome", F.lit("unknown_user")))


def load_warehouse(spark: SparkSession, raw_dir: str, folder: str) -> DataFrame:
    """Write the typed tables and, as ``<name>_rejects``, the raw rows left out; return the rows per table and outcome."""
    raw = {name: read_raw(spark, raw_dir, f"app_{name}") for name in ("users", "events", "sessions", "payments")}
    judged = {
        "users": judge_users(raw["users"]),
        "events": judge_events(raw["events"]),
        "sessions": judge_dated(raw["sessions"], "session_start"),
        "payments": judge_dated(raw["payments"], "payment_date"),
    }
    keys = {"events": "event_id", "sessions": "session_id", "payments": "payment_id"}
    cleaners = {
        "users": cleaning.clean_users,
        "events": cleaning.clean_events,
        # Gaps get the medians of all clean sessions, as elsewhere, also of those that aren't loaded.
        "sessions": lambda rows: cleaning.clean_sessions(rows, medians_of=raw["sessions"]),
        "payments": cleaning.clean_payments,
    }
    counts = []
    for name, rows in judged.items():
        rows = written(rows, f"judged-{name}")
        loaded, rejected = rows.where("outcome is null"), rows.where("outcome is not null")
        if name == "users":
            known = loaded
        else:
            loaded, keyless = split_by_key(loaded, keys[name])
            loaded, strangers = split_by_user(loaded, known)
            rejected = rejected.unionByName(keyless).unionByName(strangers)
        write_table(cleaners[name](loaded.drop("outcome")), folder, name)
        rejects = write_table(rejected, folder, f"{name}_rejects")
        # Counted in the written tables, which takes no further pass over the exports.
        outcomes = read_clean(spark, folder, name).select(F.lit(LOADED).alias("outcome")).unionByName(
            spark.read.schema("outcome string").parquet(rejects))
        counts.append(outcomes.groupBy("outcome").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "outcome", "rows"))
    return reduce(DataFrame.unionByName, counts)


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports of ``data_dir`` and publish the four tables and their rejects together."""
    with new_version(spark, job_folder(spark, "warehouse", data_dir)) as folder:
        return load_warehouse(spark, data_dir, folder)
