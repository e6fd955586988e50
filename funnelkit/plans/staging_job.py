"""Load sessions staged as text from another store into a typed sessions table.

Steps: write the staged all-text table (replacing an earlier one), convert each
column strictly, write rows that convert to the typed table and rows with any
value that does not convert to a rejects table with the first failing column.
Measures are rounded to whole numbers half-to-even (2.5 -> 2, 3.5 -> 4).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit import schemas
from funnelkit.functions.parsing import blank_to_null, parse_decimal, parse_timestamp, parse_whole_number
from funnelkit.session import job_folder
from funnelkit.sources.tables import read_raw, table_path, write_table


def _whole_measure(text):
    value = parse_decimal(text)
    finite = F.when(F.abs(value) < F.lit(float("inf")), value)
    return F.rint(finite).try_cast("int")


_CONVERTERS = {
    "session_id": parse_whole_number,
    "user_id": parse_whole_number,
    "session_start": parse_timestamp,
    "session_duration_sec": _whole_measure,
    "pages_viewed": _whole_measure,
}


def convert_staged_sessions(staged: DataFrame) -> DataFrame:
    """Typed columns plus ``_failed``: the first column whose non-NULL text did not convert."""
    texts = {c: blank_to_null(c) for c in _CONVERTERS}
    typed = {c: conv(texts[c]) for c, conv in _CONVERTERS.items()}
    failed = F.coalesce(*[F.when(texts[c].isNotNull() & typed[c].isNull(), F.lit(c)) for c in _CONVERTERS])
    return staged.select(
        *[F.col(c).alias(f"_text_{c}") for c in _CONVERTERS],
        *[typed[c].alias(c) for c in _CONVERTERS],
        failed.alias("_failed"),
    )


def stage_sessions(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Stage ``source`` as text, write typed and rejected rows, and return the typed table."""
    as_text = source.select(*[F.col(c).cast("string").alias(c) for c in _CONVERTERS])
    write_table(as_text, out_dir, "sessions_staged")
    staged = spark.read.schema(schemas.STAGED_SESSIONS).parquet(table_path(out_dir, "sessions_staged"))
    converted = convert_staged_sessions(staged)
    write_table(converted.where(F.col("_failed").isNull()).select(*_CONVERTERS), out_dir, "sessions_typed")
    write_table(converted.where(F.col("_failed").isNotNull()).select(
        *[F.col(f"_text_{c}").alias(c) for c in _CONVERTERS], F.col("_failed").alias("failed_column")),
        out_dir, "sessions_rejects")
    return spark.read.schema(schemas.TYPED_SESSIONS).parquet(table_path(out_dir, "sessions_typed"))


def session_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage ``session_import`` of ``data_dir`` into its lasting folder under the shared checkpoint folder."""
    return stage_sessions(spark, read_raw(spark, data_dir, "session_import"), job_folder(spark, "staging", data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the typed table, used by the tests.


def _staged_sql() -> str:
    from funnelkit.operators.cleaning import sql_timestamp, sql_trim

    def text(c):
        return f"NULLIF({sql_trim(c)}, '')"

    def whole(c):
        return f"CASE WHEN regexp_full_match({text(c)}, '[0-9]+') THEN TRY_CAST({text(c)} AS BIGINT) END"

    def measure(c):
        num = (f"CASE WHEN regexp_full_match({text(c)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
               f"THEN TRY_CAST({text(c)} AS DOUBLE) END")
        return f"TRY_CAST(round_even(CASE WHEN isfinite({num}) THEN {num} END, 0) AS INTEGER)"

    conv = {
        "session_id": whole("session_id"),
        "user_id": whole("user_id"),
        "session_start": sql_timestamp(text("session_start")),
        "session_duration_sec": measure("session_duration_sec"),
        "pages_viewed": measure("pages_viewed"),
    }
    ok = " AND ".join(f"({text(c)} IS NULL OR {e} IS NOT NULL)" for c, e in conv.items())
    cols = ", ".join(f"{e} AS {c}" for c, e in conv.items())
    return f"SELECT {cols} FROM session_import WHERE {ok}"


SESSION_STAGING_JOB_SQL = _staged_sql()
