"""Streaming jobs: several micro-batches and a restart give the batch result."""

import glob
import os
import shutil
import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from funnelkit.operators import cleaning, funnel
from funnelkit import schemas
from funnelkit.sources.tables import read_raw
from funnelkit.streaming.checkouts import OPEN_CHECKOUTS_SQL, open_checkout_stream, open_checkouts
from funnelkit.streaming.entries import FIRST_DAYS, STAGE_ENTRIES_SQL, earlier_first_days, stage_entry_stream
from funnelkit.streaming.events import clean_event_rows, clean_event_stream, read_stored
from funnelkit.streaming.funnel import funnel_stage_stream
from funnelkit.streaming.users import DECISION_SCHEMA, ID_SLOTS, new_decisions, user_merge_stream
from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows


def split_in_order(spark, name, key, parts, scratch):
    """Write a raw table as ``parts`` files in ascending ``key`` order; return them in order."""
    staging = f"{scratch}/staging_{name}"
    read_raw(spark, data_dir("odd"), name).repartitionByRange(parts, key).sortWithinPartitions(key) \
        .write.parquet(staging)
    return sorted(glob.glob(f"{staging}/part-*.parquet"))


def deliver(files, source):
    """Copy files into the stream's source folder with rising modification times."""
    os.makedirs(source, exist_ok=True)
    base = time.time() - 10_000
    for i, f in enumerate(files):
        target = f"{source}/{os.path.basename(f)}"
        shutil.copy(f, target)
        stamp = base + len(os.listdir(source)) * 10 + i
        os.utime(target, (stamp, stamp))


@pytest.fixture()
def odd_raw(spark):
    return lambda name: read_raw(spark, data_dir("odd"), name)


def test_event_stream_with_restart(spark, scratch, odd_raw):
    files = split_in_order(spark, "app_events", "event_id", 6, scratch)
    source, out = f"{scratch}/src", f"{scratch}/out"
    deliver(files[:2], source)
    clean_event_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    deliver(files[2:], source)
    result = clean_event_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    expected = cleaning.clean_events(odd_raw("app_events"))
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_event_stream_replay_of_a_batch_adds_nothing(spark, scratch, odd_raw):
    files = split_in_order(spark, "app_events", "event_id", 3, scratch)
    source, out = f"{scratch}/src", f"{scratch}/out"
    deliver(files, source)
    clean_event_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    # Drop the record of the last committed batch, as if the job died before committing it.
    commits = sorted(glob.glob(f"{out}/_checkpoints/events/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    result = clean_event_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    expected = cleaning.clean_events(odd_raw("app_events"))
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_funnel_stream_with_restart(spark, scratch, odd_raw):
    files = split_in_order(spark, "app_events", "event_id", 5, scratch)
    source, out = f"{scratch}/src", f"{scratch}/out"
    deliver(files[:3], source)
    funnel_stage_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    deliver(files[3:], source)
    result = funnel_stage_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    expected = funnel.funnel_stages(cleaning.clean_events(odd_raw("app_events")))
    assert_same_rows(spark_rows(result), spark_rows(expected), ordered=True)


@pytest.mark.parametrize("parts,first", [(4, 1), (7, 5)])
def test_user_merge_in_batches(spark, scratch, odd_raw, parts, first):
    files = split_in_order(spark, "app_users", "load_seq", parts, scratch)
    source, out = f"{scratch}/src", f"{scratch}/out"
    deliver(files[:first], source)
    user_merge_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=2)
    deliver(files[first:], source)
    result = user_merge_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    expected = cleaning.clean_users(odd_raw("app_users"))
    assert_same_rows(spark_rows(result), spark_rows(expected))


def test_user_merge_reads_only_decisions_on_neighbouring_ids(spark, scratch):
    # Made-up signups: ids far apart, negative, null, and 5 beside one that shares its partition.
    ids = [5, 5 + (ID_SLOTS << 20), 5 << 20, -1, None]
    batches = [[(i, "2025-01-01") for i in ids], [(i, "2025-02-02") for i in [*ids, 6]]]
    for n, signups in enumerate(batches):
        rows = [Row(user_id=i, signup_date=day, load_seq=10 * n + k) for k, (i, day) in enumerate(signups)]
        made = spark.createDataFrame([], schemas.RAW_TABLES["app_users"]).unionByName(
            spark.createDataFrame(rows, "user_id long, signup_date string, load_seq long"), allowMissingColumns=True)
        made.coalesce(1).write.parquet(f"{scratch}/staging/{n}")
        deliver(glob.glob(f"{scratch}/staging/{n}/part-*.parquet"), f"{scratch}/src")
        found = user_merge_stream(spark, f"{scratch}/src", f"{scratch}/out", pattern="*.parquet").collect()
    assert {x.user_id: x.signup_date.month for x in found} == dict.fromkeys(ids, 1) | {6: 2} and len(found) == 6

    history = read_stored(spark, f"{scratch}/out/decisions_by_id", DECISION_SCHEMA)
    later = new_decisions(made.where("user_id = 6"), history, 2)
    assert later.count() == 0
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert "id_slot" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def forget_last_commit(checkpoint):
    """Drop the record of the last committed batch, as if the job had died before committing it."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for path in (last, f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"):
        if os.path.exists(path):
            os.remove(path)


def test_open_checkouts_with_restart_and_replay(spark, scratch):
    files = split_in_order(spark, "app_events", "event_id", 5, scratch)
    source, out = f"{scratch}/src", f"{scratch}/out"
    deliver(files[:2], source)
    open_checkout_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    forget_last_commit(f"{out}/_checkpoints/checkouts")
    deliver(files[2:], source)
    result = open_checkout_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    columns, expected = duck_rows(data_dir("odd"), OPEN_CHECKOUTS_SQL)
    assert result.columns == columns and len(expected) > 10
    assert_same_rows(spark_rows(result), expected)


def test_a_late_success_removes_a_user_for_good(spark, scratch):
    # Made-up events: user 1 pays later, with an earlier date, and tries again; user 2 repeats one delivery.
    days = [
        [(1, 1, "payment_initiated", "2025-03-02", 19.0), (2, 2, "payment_initiated", "2025-03-02", None), (3, 3, "payment_failed", "2025-03-02", None)],
        [(4, 1, "payment_success", "2025-03-01", 19.0), (5, 2, "payment_initiated", "2025-03-02", 49.0), (6, 2, "payment_failed", "2025-03-02 10:00:00", None)],
        [(7, 1, "payment_initiated", "2025-03-09", 19.0), (8, 2, "payment_initiated", "2025-03-01", -5.0), (9, 2, "Payment_success", "2025-03-04", 1.0)],
    ]
    lists = []
    for n, rows in enumerate(days):
        spark.createDataFrame(rows, schemas.RAW_EVENTS).coalesce(1).write.parquet(f"{scratch}/staging/{n}")
        deliver(glob.glob(f"{scratch}/staging/{n}/part-*.parquet"), f"{scratch}/src")
        found = open_checkout_stream(spark, f"{scratch}/src", f"{scratch}/out", pattern="*.parquet").collect()
        lists.append({x.user_id: (x.first_initiated.day, x.last_initiated.day, x.attempts, x.failures, x.last_value) for x in found})
    assert lists == [{1: (2, 2, 1, 0, 19.0), 2: (2, 2, 1, 0, None)}, {2: (2, 2, 1, 1, None)}, {2: (1, 2, 2, 1, None)}]


def test_open_checkouts_are_worked_out_without_python(spark):
    # Made-up events: user 1 repeats a delivery, user 2 succeeds before trying, user 3 only fails.
    rows = [(4, 1, "payment_initiated", "2025-03-02", 5.0), (2, 1, "payment_initiated", "2025-03-02", None), (3, 1, "payment_failed", "2025-03-02", None),
            (5, 2, "payment_success", "2025-03-01", 9.0), (6, 2, "payment_initiated", "2025-03-02", 9.0), (7, 3, "payment_failed", "2025-03-02", None)]
    found = open_checkouts(clean_event_rows(spark.createDataFrame(rows, schemas.RAW_EVENTS)))
    assert [(x.user_id, x.attempts, x.failures, x.last_value) for x in found.collect()] == [(1, 1, 1, None)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Python" not in plan and "Pandas" not in plan


def test_stage_entries_move_to_earlier_days(spark, scratch):
    # The newest events come first, so that nearly every user moves to an earlier day.
    files = split_in_order(spark, "app_events", "event_time", 5, scratch)[::-1]
    source, out = f"{scratch}/src", f"{scratch}/out"
    deliver(files[:3], source)
    stage_entry_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    forget_last_commit(f"{out}/_checkpoints/entries")
    deliver(files[3:], source)
    result = stage_entry_stream(spark, source, out, pattern="*.parquet", max_files_per_trigger=1)
    columns, expected = duck_rows(data_dir("odd"), STAGE_ENTRIES_SQL)
    assert result.columns == columns and len(expected) > 500
    assert_same_rows(spark_rows(result), expected)


def test_stage_entries_compare_first_days_of_neighbouring_users_only(spark, scratch):
    # Made-up events: none reaches a stage at first; then user 5 moves to an earlier day and a far user enters.
    far = 5 + (7 << 20)
    days = [
        [(1, 5, "page_view", "2025-03-01", None)],
        [(2, 5, "signup", "2025-03-04", None), (3, far, "signup", "2025-03-04", None)],
        [(4, 5, "signup", "2025-03-02", None), (5, 5, "signup", "2025-03-09", None)],
    ]
    trends = []
    for n, rows in enumerate(days):
        spark.createDataFrame(rows, schemas.RAW_EVENTS).coalesce(1).write.parquet(f"{scratch}/staging/{n}")
        deliver(glob.glob(f"{scratch}/staging/{n}/part-*.parquet"), f"{scratch}/src")
        found = stage_entry_stream(spark, f"{scratch}/src", f"{scratch}/out", pattern="*.parquet").collect()
        trends.append({x.day.day: x.new_users for x in found})
    assert trends == [{}, {4: 2}, {2: 1, 4: 1}]

    history = read_stored(spark, f"{scratch}/out/first_days", FIRST_DAYS)
    reached = spark.sql("select 5L as user_id, stage, date'2025-03-01' as day from values ('signup') as t(stage)")
    reached = reached.withColumn("stage", F.lit(history.first().stage))
    moved = earlier_first_days(reached, history, 3)
    assert [(x.day.day, x.before.day) for x in moved.collect()] == [(1, 2)]
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert "id_slot" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
