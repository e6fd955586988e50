"""CSV scan and sink round trips, and catalog table management."""

import pytest
from pyspark.sql import functions as F

from funnelkit import schemas
from funnelkit.sources import (csv_scan_inferred, csv_scan_typed, csv_sink, table_create, table_restage,
                               table_retype, table_scan)
from funnelkit.sources.inference import value_kinds
from funnelkit.sources.tables import read_raw
from tests.helpers import assert_same_rows, data_dir, spark_rows


def test_csv_round_trip_keeps_rows_and_missing_tokens(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "app_payments")
    csv_sink(raw, f"{scratch}/payments")
    back = csv_scan_typed(spark, f"{scratch}/payments", schemas.RAW_PAYMENTS)
    assert_same_rows(spark_rows(back), spark_rows(raw))
    inferred = csv_scan_inferred(spark, f"{scratch}/payments")
    assert inferred.count() == raw.count()


def test_csv_reader_keeps_na_country_and_nulls_missing_tokens(spark, scratch):
    # Made-up rows: NA is a country code and must stay text; N/A means missing.
    rows = spark.createDataFrame([("NA", "N/A", 'say "hi"'), ("US", "30", "x")], "country string, age string, note string")
    csv_sink(rows, f"{scratch}/users")
    got = sorted(tuple(r) for r in csv_scan_inferred(spark, f"{scratch}/users").collect())
    assert got[0][0] == "NA" and got[0][1] is None and got[0][2] == 'say "hi"'


def test_restage_and_retype(spark):
    spark.sql("DROP TABLE IF EXISTS staged_sessions_check")
    sessions = read_raw(spark, data_dir("sf0.001"), "session_import")
    table_restage(sessions, "staged_sessions_check")
    staged = table_scan(spark, "staged_sessions_check")
    assert all(t == "string" for _, t in staged.dtypes)
    typed = table_retype(staged, schemas.TYPED_SESSIONS)
    assert dict(typed.dtypes)["session_duration_sec"] == "int"
    assert typed.count() == sessions.count()
    assert typed.where(F.col("session_id").isNull()).count() == 0
    # New rows that come from the old ones take their place; a failure on the way leaves the old ones.
    table_restage(staged.where("session_id = '1'").unionByName(staged.limit(2)), "staged_sessions_check")
    assert table_scan(spark, "staged_sessions_check").count() in (2, 3)
    with pytest.raises(Exception):
        table_restage(staged.withColumn("user_id", F.raise_error(F.lit("made up"))), "staged_sessions_check")
    assert table_scan(spark, "staged_sessions_check").count() in (2, 3)
    spark.sql("DROP TABLE IF EXISTS staged_sessions_check")


def test_table_create_declares_an_empty_table(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS declared_payments_check")
    table_create(spark, "declared_payments_check", schemas.CLEAN_PAYMENTS, f"{scratch}/declared")
    assert table_scan(spark, "declared_payments_check").count() == 0
    assert table_scan(spark, "declared_payments_check").schema.fieldNames() == schemas.CLEAN_PAYMENTS.fieldNames()
    spark.sql("DROP TABLE IF EXISTS declared_payments_check")


def test_kinds_of_values_are_found_one_value_a_row(spark):
    # Made-up texts: whole numbers in five forms, then a decimal, a number out of range and a time with a no-break space.
    texts = ["4.", ".0", "-7\n", "1e3", "+9223372036854775807", "9223372036854775808", "1e999", "2025-01-02\u00a0", "2025-02-30", " NA "]
    found = value_kinds(spark.createDataFrame([(t, None) for t in texts], "`a.b` string, empty string"))
    assert [tuple(x) for x in found.collect()] == [("a.b", "STRING", 1, 5, 1, 1, 2), ("empty", "STRING", 10, 0, 0, 0, 0)]
    assert "Expand" in found._jdf.queryExecution().optimizedPlan().toString()
