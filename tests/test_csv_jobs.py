"""CSV files give back what was written, and types follow from all values."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from funnelkit.functions.parsing import strip_spaces
from funnelkit.operators import cleaning
from funnelkit.plans.csv_jobs import csv_handoff_job, hand_over, raw_csv_intake_job, take_in
from funnelkit.sources.files import csv_scan_inferred, csv_scan_typed, csv_sink
from funnelkit.sources.inference import MISSING_TOKENS
from funnelkit.sources.tables import read_raw
from tests.helpers import data_dir

# Made-up texts that plain CSV changes or drops.
NASTY = ["", " ", "NA", "null", "\\N", "\\", "\\n", "\\\\/", "a\nb", "\r\n", "\r", 'say "hi"', '"', '""', "a,b", " padded\t", "#x", "é’中😀", "\0", " ", "﻿", None]


def test_every_value_survives(spark, scratch):
    r = random.Random(3)
    texts = NASTY + ["".join(r.choice([x for x in NASTY if x] + ["x", "N", "/"]) for _ in range(r.randrange(6))) for _ in range(400)]
    numbers = [0.1 + 0.2, -0.0, float("nan"), float("inf"), -float("inf"), 1e300, 5e-324, 123456789.123456789, None]
    rows = [(i, t, numbers[i % len(numbers)], dt.datetime(2025, 3, 9, 2, 30, 1, i) if i % 5 else None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, (None, None, None, None, None)], "id long, t string, d double, at timestamp_ntz, last string")
    csv_sink(df, f"{scratch}/t")
    back = csv_scan_typed(spark, f"{scratch}/t", df.schema)
    assert back.schema == df.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    one = df.select("t")
    csv_sink(one, f"{scratch}/one")
    assert sorted(map(repr, csv_scan_typed(spark, f"{scratch}/one", one.schema).collect())) == sorted(map(repr, one.collect()))


def test_files_are_profiled_as_read(spark, scratch):
    rows = [("a", 0.0), ("A", -0.0), ("", float("nan")), (None, float("nan")), ("a ", None), ("a", 1.0)]
    found = hand_over({"t": spark.createDataFrame(rows, "x string, y double"), "none": spark.createDataFrame([], "z long")}, scratch)
    assert sorted(map(tuple, found.collect())) == [("none", "z", 0, 0, 0), ("t", "x", 6, 5, 4), ("t", "y", 6, 5, 3)]


def test_handoff_of_the_clean_tables(spark):
    folder = data_dir("odd")
    found = {(x.table_name, x.column_name): (x.rows, x.non_null, x.distinct_values) for x in csv_handoff_job(spark, folder).collect()}
    for name, clean, raw in (("users", cleaning.clean_users, "app_users"), ("sessions", cleaning.clean_sessions, "app_sessions")):
        df = clean(read_raw(spark, folder, raw))
        for c in df.columns:
            assert found[name, c] == tuple(df.agg(F.count("*"), F.count(c), F.countDistinct(c)).first())
    assert len(found) == 22
    assert found == {(x.table_name, x.column_name): (x.rows, x.non_null, x.distinct_values) for x in csv_handoff_job(spark, folder).collect()}


def test_types_follow_from_all_values(spark, scratch):
    # Made-up columns, each with values of its own kinds.
    columns = {
        "whole": (["12", " 4.0 ", "1e3", "N/A", "-7", "9007199254740993"], "BIGINT", (1, 5, 0, 0, 0)),
        "number": (["1", "2.5", "1e-3", "nan", "", "9223372036854775808"], "DOUBLE", (2, 1, 3, 0, 0)),
        "time": (["2025-01-01", "2025-01-01T10:00:00", None, "NULL", " 2025-02-28 01:02:03", "NA"], "TIMESTAMP_NTZ", (3, 0, 0, 3, 0)),
        "country": (["US", "NA", " de", None, "1", "2"], "STRING", (2, 2, 0, 0, 2)),
        "mixed": (["2025-01-01", "5", "NA", "NA", "NA", "NA"], "STRING", (4, 1, 0, 1, 0)),
        "none": (["NA", None, "", "-nan", " ", "<NA>"], "STRING", (6, 0, 0, 0, 0)),
        "bad": (["2025-02-30", "1e999", "1", ".", "+", "12d"], "STRING", (0, 1, 0, 0, 5)),
    }
    df = spark.createDataFrame([*zip(*(values for values, _, _ in columns.values()))], ", ".join(f"{c} string" for c in columns))
    csv_sink(df, f"{scratch}/in")
    found = {x.column_name: tuple(x)[2:] for x in take_in(spark, {"t": f"{scratch}/in"}, scratch).collect()}
    assert found == {c: (kind, *counts) for c, (_, kind, counts) in columns.items()}
    typed = spark.read.parquet(f"{scratch}/t.parquet").collect()
    assert sorted(x.whole for x in typed if x.whole is not None) == [-7, 4, 12, 1000, 9007199254740993]
    assert {x.country for x in typed} == {"US", "NA", " de", None, "1", "2"}
    assert sum(x.number is None for x in typed) == 2 and sum(x.time is None for x in typed) == 3
    assert dict(csv_scan_inferred(spark, f"{scratch}/in").dtypes)["whole"] == "bigint"


def test_files_of_other_programs(spark, scratch):
    with open(f"{scratch}/other.csv", "w", encoding="utf-8", newline="") as file:
        file.write('id,note\r\n1,"two\nlines, ""quoted"""\r\nN/A,\\N\r\n3,\r\n')
    found = csv_scan_inferred(spark, f"{scratch}/other.csv", plain=True).collect()
    assert [tuple(x) for x in found] == [(1, 'two\nlines, "quoted"'), (None, "\\N"), (3, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_intake_of_the_raw_exports(spark, folder):
    found = {(x.table_name, x.column_name): x for x in raw_csv_intake_job(spark, data_dir(folder)).collect()}
    users = read_raw(spark, data_dir(folder), "app_users")
    country, key = found["app_users", "country"], found["app_users", "user_id"]
    assert (country.inferred_type, key.inferred_type, found["app_events", "event_value"].inferred_type) == ("STRING", "BIGINT", "DOUBLE")
    missing = F.col("country").isNull() | strip_spaces("country").isin(*MISSING_TOKENS)
    assert country.missing == users.where(missing).count()
    assert all(sum(tuple(x)[3:]) == users.count() for (t, _), x in found.items() if t == "app_users")
