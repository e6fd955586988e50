"""Column helpers that must not depend on the session time zone (the test session runs in New York)."""

from pyspark.sql import functions as F

from funnelkit.functions.numeric import elapsed_seconds, micros_since_epoch


def test_elapsed_seconds_across_daylight_saving_change(spark):
    # 02:02:15 on 2025-03-09 does not exist as New York local time; zone-less times have no such gap.
    df = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:02:15' AS a, TIMESTAMP_NTZ'2025-03-09 03:33:01.5' AS b, "
                   "TIMESTAMP_NTZ'2025-11-02 00:30:00' AS c, TIMESTAMP_NTZ'2025-11-02 02:30:00' AS d")
    row = df.select(elapsed_seconds("a", "b").alias("ab"), elapsed_seconds("b", "a").alias("ba"),
                    elapsed_seconds("c", "d").alias("cd"), elapsed_seconds("a", F.lit(None).cast("timestamp_ntz"))
                    .alias("null_end")).first()
    assert row.ab == 5446.5
    assert row.ba == -5446.5
    assert row.cd == 7200.0
    assert row.null_end is None


def test_micros_since_epoch_either_side_of_1970(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'1969-12-31 23:59:59.5' AS a, TIMESTAMP_NTZ'2025-07-01 03:33:01.25' AS b, "
                   "TIMESTAMP_NTZ'2025-03-09 02:02:15' AS c")
    row = df.select(micros_since_epoch("a").alias("a"), micros_since_epoch("b").alias("b"),
                    micros_since_epoch("c").alias("c")).first()
    assert row.a == -500_000
    assert row.b == 1_751_340_781_250_000
    assert row.c == 1_741_485_735_000_000
