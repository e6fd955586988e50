"""Every raw row has one outcome, keys hold in what is loaded, and tables are published together."""

import os

import pytest

from funnelkit.operators import cleaning, quality
from funnelkit.plans.warehouse_job import load_warehouse, split_by_key, warehouse_load_job
from funnelkit.session import job_folder
from funnelkit.sources.tables import read_clean, read_raw
from funnelkit.sources.versions import current_version, new_version
from tests.helpers import data_dir


def write(spark, folder, name, rows):
    from funnelkit import schemas

    spark.createDataFrame(rows, schemas.RAW_TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("sent", [1_000_000, 0])
def test_outcomes_by_hand(spark, scratch, monkeypatch, sent):
    monkeypatch.setattr(quality, "SENT_KEYS", sent)
    day = "2025-01-02"
    user = lambda i, date, seq: (i, date, "US", "mobile", "ads", "30", None, seq)
    write(spark, f"{scratch}/raw", "app_users", [user(1, day, 1), user(1, day, 2), user(2, "bad", 3), user(2, day, 4), user(None, day, 5), user(None, day, 6), user(3, day, 7)])
    event = lambda i, u, kind, time=day: (i, u, kind, time, None)
    write(spark, f"{scratch}/raw", "app_events", [
        event(1, 1, "signup"), event(1, 1, "signup"), event(2, 1, "signup"), event(3, 1, "Signup"), event(4, 1, "Signup"), event(5, 2, "signup"),
        event(6, None, "signup"), event(7, 3, "signup", None), event(8, 3, None)])
    session = lambda i, u, start, seconds: (i, u, start, seconds, 1.0)
    write(spark, f"{scratch}/raw", "app_sessions", [session(1, 1, day, 10.0), session(1, 1, day, 10.0), session(2, 1, day, None), session(3, 9, day, 40.0), session(4, 9, None, 1.0)])
    write(spark, f"{scratch}/raw", "app_payments", [(1, 1, 19.0, " Success ", day), (2, 2, 19.0, "failed", day)])
    found = {(x.table_name, x.outcome): x.rows for x in load_warehouse(spark, f"{scratch}/raw", f"{scratch}/out").collect()}
    assert found == {
        ("users", "loaded"): 2, ("users", "repeated"): 3, ("users", "invalid_time"): 1, ("users", "missing_key"): 1,
        ("events", "loaded"): 2, ("events", "repeated"): 3, ("events", "invalid_type"): 2, ("events", "invalid_time"): 1, ("events", "unknown_user"): 1,
        ("sessions", "loaded"): 2, ("sessions", "repeated_key"): 1, ("sessions", "unknown_user"): 1, ("sessions", "invalid_time"): 1,
        ("payments", "loaded"): 1, ("payments", "unknown_user"): 1,
    }
    # The gap has the median of 10, 10 and 40, also though two of these rows are left out.
    assert sorted(x.session_duration_sec for x in read_clean(spark, f"{scratch}/out", "sessions").collect()) == [10.0, 10.0]
    assert spark.read.parquet(f"{scratch}/out/events_rejects.parquet").count() == 7


def test_outcomes_are_counted_in_the_written_tables(spark, scratch):
    """Counting takes no further pass over the exports."""
    plan = load_warehouse(spark, data_dir("sf0.001"), f"{scratch}/out")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Relation [outcome" in plan


def test_rows_that_share_a_key_are_told_apart(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "b", None), (2, "c", None), (None, "d", None), (None, "e", None)],
                                 "event_id long, text string, outcome string")
    loaded, rejected = split_by_key(rows, "event_id")
    found = loaded.collect() + rejected.collect()
    assert sorted(x.text for x in found) == list("abcde")
    assert sorted((x.event_id or 0, x.outcome or "") for x in found) == [(0, "missing_key"), (0, "missing_key"), (1, ""), (1, "repeated_key"), (2, "")]
    # Only rows whose key repeats are sorted, so what is read back has no window.
    assert "Window" not in loaded._jdf.queryExecution().optimizedPlan().toString()


def test_the_exports_are_loaded_with_keys_that_hold(spark):
    folder = data_dir("odd")
    found = sorted(map(tuple, warehouse_load_job(spark, folder).collect()))
    now = current_version(spark, job_folder(spark, "warehouse", folder))
    users = read_clean(spark, now, "users")
    for name, key, clean in (("users", "user_id", cleaning.clean_users), ("events", "event_id", cleaning.clean_events), ("sessions", "session_id", cleaning.clean_sessions), ("payments", "payment_id", cleaning.clean_payments)):
        raw, table = read_raw(spark, folder, f"app_{name}"), read_clean(spark, now, name)
        assert sum(x[2] for x in found if x[0] == name) == raw.count()
        assert table.select(key).distinct().count() == table.count() == dict((x[1], x[2]) for x in found if x[0] == name)["loaded"]
        assert table.where(f"{key} is null").count() == 0
        assert table.exceptAll(clean(raw)).count() == 0
        assert table.where("user_id is not null").join(users, "user_id", "left_anti").count() == 0
    assert sorted(map(tuple, warehouse_load_job(spark, folder).collect())) == found


def test_a_version_is_seen_when_it_is_complete(spark, scratch):
    assert current_version(spark, scratch) is None
    with new_version(spark, scratch) as first:
        spark.range(3).write.parquet(f"{first}/t")
        assert current_version(spark, scratch) is None
    with pytest.raises(RuntimeError), new_version(spark, scratch) as broken:
        spark.range(9).write.parquet(f"{broken}/t")
        raise RuntimeError("stopped on purpose")
    assert current_version(spark, scratch) == first
    made = []
    for n in range(4):
        with new_version(spark, scratch, made) as last:
            spark.range(n).write.parquet(f"{last}/t")
    assert current_version(spark, scratch) == last and spark.read.parquet(f"{last}/t").count() == 3
    # Of its own versions a job keeps two; those of others stay.
    assert os.path.isdir(first) and len([f for f in os.listdir(f"{scratch}/published") if f[0] != "."]) == 3
