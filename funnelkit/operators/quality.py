"""Data-quality reports, constraint audits and profiling queries.

Declared keys and constraints are not enforced by Spark tables, so each one
becomes an audit that returns the violating rows or key values.  Before/after
quality counts are one aggregation per side, unfolded to one row per metric.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.numeric import approx_distinct
from funnelkit.operators.cleaning import CLEAN_CTES_SQL, EVENT_KEY, VALID_EVENT_TYPES, parted_by_key

USER_METRICS = ("rows", "null_signup_date", "null_age", "null_plan_type", "duplicate_user_ids")
EVENT_METRICS = ("rows", "duplicates", "negative_values", "invalid_types")


def surplus_rows(keys: Sequence[str]):
    """Rows minus distinct key combinations, NULL equal to NULL (keys wrapped in a struct,
    because a multi-column distinct count would skip rows with any NULL)."""
    return F.count("*") - F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def _user_counts(users: DataFrame) -> DataFrame:
    return users.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("signup_date").isNull()).alias("null_signup_date"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if(F.col("plan_type").isNull()).alias("null_plan_type"),
        surplus_rows(["user_id"]).alias("duplicate_user_ids"),
    )


def _event_counts(events: DataFrame) -> DataFrame:
    """Counts of one side of the report.

    Rows that are equal in the key are counted first, each part of the log for itself.
    """
    keys = list(EVENT_KEY)
    by_key = events.select(*keys, "event_value").transform(parted_by_key).groupBy(*keys).agg(
        F.count("*").alias("n"), F.count_if(F.col("event_value") < 0).alias("negative"))
    valid = F.coalesce(F.col("event_type").isin(list(VALID_EVENT_TYPES)), F.lit(False))
    sums = {"rows": F.sum("n"), "duplicates": F.sum(F.col("n") - 1), "negative_values": F.sum("negative"),
            "invalid_types": F.sum(F.when(~valid, F.col("n")))}
    return by_key.agg(*[F.coalesce(total, F.lit(0)).alias(name) for name, total in sums.items()])


def _before_after(before: DataFrame, after: DataFrame, metrics: Sequence[str]) -> DataFrame:
    def longform(df, name):
        return df.select(*[F.col(m).cast("long") for m in metrics]).unpivot(
            [], list(metrics), "metric", name)

    order = F.array_position(F.array(*[F.lit(m) for m in metrics]), F.col("metric"))
    return longform(before, "before").join(longform(after, "after"), "metric").orderBy(order).select(
        "metric", "before", "after")


def users_quality(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows, missing dates, ages and plans and repeated ids, before and after cleaning.

    Before is measured on the raw text, so unparseable dates are not NULL yet
    and the NULL-age count can rise after cleaning.
    """
    return _before_after(_user_counts(raw), _user_counts(clean), USER_METRICS)


def events_quality(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows, repeated events, negative values and invalid types, before and after cleaning."""
    return _before_after(_event_counts(raw), _event_counts(clean), EVENT_METRICS)


def quality_scorecard(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Stack quality reports by table; a metric passes when its after-value is 0,
    and the ``rows`` metric always passes."""
    frames = [df.select(F.lit(name).alias("table_name"), "metric", "before", "after")
              for name, df in reports.items()]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    ok = (F.col("metric") == "rows") | (F.col("after") == 0)
    return stacked.withColumn("ok", F.coalesce(ok, F.lit(False)))


def primary_key_audit(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that are NULL or occur on more than one row, per table, with their row counts."""
    frames = []
    for name, (df, key) in tables.items():
        counted = df.groupBy(F.col(key).cast("long").alias("key_value")).agg(F.count("*").alias("rows"))
        frames.append(counted.where(F.col("key_value").isNull() | (F.col("rows") > 1))
                      .select(F.lit(name).alias("table_name"), "key_value", "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


SENT_KEYS = 1_000_000
"""Unknown keys that go to all executors; if there are more, rows are shuffled to them."""


def unknown_keys(rows: DataFrame, parent: DataFrame, key: str = "user_id") -> DataFrame:
    """The distinct non-NULL keys of ``rows`` that ``parent`` lacks, ready to be joined to ``rows``.

    Keys are reduced to one row each before they meet the parent, so a key that very many
    rows share costs no more than others.  They are counted first: what is few enough
    goes to all executors, and the rows stay where they are.
    """
    known = parent.where(F.col(key).isNotNull()).select(key)
    unknown = rows.where(F.col(key).isNotNull()).select(key).distinct().join(known, key, "left_anti")
    return F.broadcast(unknown) if unknown.limit(SENT_KEYS + 1).count() <= SENT_KEYS else unknown


def foreign_key_audit(children: Mapping[str, tuple[DataFrame, str]], parent: DataFrame,
                      key: str = "user_id") -> DataFrame:
    """Child rows whose non-NULL key has no parent row (repeated child rows repeat)."""
    frames = []
    for name, (df, row_id) in children.items():
        orphans = df.join(unknown_keys(df, parent, key), key, "left_semi")
        frames.append(orphans.select(F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"),
                                     F.col(key).alias(key)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, values that aren't NULL and different values; all NaN are one value, and so are both zeros.

    Rows are combined per column and value before the shuffle, so a value that most rows
    share costs no more than others.
    """
    def text(name: str, kind: str) -> Column:
        value = F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)  # -0.0 becomes 0.0
        return value.cast("string").alias(name)

    values = df.select(*[text(*c) for c in df.dtypes]).unpivot([], df.columns, "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    profile = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("non_null"),
        F.count_if(present).alias("distinct_values"))
    # An empty table still has its columns.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(profile, "column_name", "left").fillna(0).select(F.lit(table_name).alias("table_name"), "*")


def length_audit(df: DataFrame, col: str, max_len: int, row_id: str) -> DataFrame:
    """Rows whose text is longer than ``max_len`` characters (NULL has no length)."""
    length = F.char_length(F.col(col))
    return df.where(length > max_len).select(row_id, col, length.cast("int").alias("type_length"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeated rows included."""
    frames = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_users_by_table(tables: Mapping[str, DataFrame], approximate: bool = False,
                            rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL ``user_id`` per table, exact or as a HyperLogLog estimate
    (fixed memory per task, relative error about ``rsd``)."""
    if approximate:
        agg = approx_distinct("user_id", rsd).alias("users_estimate")
    else:
        agg = F.count_distinct("user_id").alias("users")
    frames = [df.select("user_id").agg(agg).select(F.lit(name).alias("table_name"), "*")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per exact event-type text (NULL is one group), largest first."""
    return events.groupBy("event_type").agg(F.count("*").alias("rows")).orderBy(
        F.col("rows").desc(), F.col("event_type").asc_nulls_last())


def event_type_list(events: DataFrame) -> DataFrame:
    """Distinct exact event-type texts in code-point order, NULL last."""
    return events.select("event_type").distinct().orderBy(F.col("event_type").asc_nulls_last())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw views, used by the tests.

_VALID_LIST = ", ".join(f"'{t}'" for t in VALID_EVENT_TYPES)

_QUALITY_CTES = CLEAN_CTES_SQL + f""",
ub AS (SELECT count(*) AS rows, count(*) FILTER (WHERE signup_date IS NULL) AS null_signup_date,
              count(*) FILTER (WHERE age IS NULL) AS null_age, count(*) FILTER (WHERE plan_type IS NULL) AS null_plan_type,
              count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id FROM app_users)) AS duplicate_user_ids
       FROM app_users),
ua AS (SELECT count(*) AS rows, count(*) FILTER (WHERE signup_date IS NULL) AS null_signup_date,
              count(*) FILTER (WHERE age IS NULL) AS null_age, count(*) FILTER (WHERE plan_type IS NULL) AS null_plan_type,
              count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id FROM clean_users)) AS duplicate_user_ids
       FROM clean_users),
eb AS (SELECT count(*) AS rows,
              count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, event_type, event_time FROM app_events)) AS duplicates,
              count(*) FILTER (WHERE event_value < 0) AS negative_values,
              count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ({_VALID_LIST})) AS invalid_types
       FROM app_events),
ea AS (SELECT count(*) AS rows,
              count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, event_type, event_time FROM clean_events)) AS duplicates,
              count(*) FILTER (WHERE event_value < 0) AS negative_values,
              count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ({_VALID_LIST})) AS invalid_types
       FROM clean_events),
users_report AS (
  SELECT 'rows' AS metric, ub.rows AS before, ua.rows AS after FROM ub, ua
  UNION ALL SELECT 'null_signup_date', ub.null_signup_date, ua.null_signup_date FROM ub, ua
  UNION ALL SELECT 'null_age', ub.null_age, ua.null_age FROM ub, ua
  UNION ALL SELECT 'null_plan_type', ub.null_plan_type, ua.null_plan_type FROM ub, ua
  UNION ALL SELECT 'duplicate_user_ids', ub.duplicate_user_ids, ua.duplicate_user_ids FROM ub, ua),
events_report AS (
  SELECT 'rows' AS metric, eb.rows AS before, ea.rows AS after FROM eb, ea
  UNION ALL SELECT 'duplicates', eb.duplicates, ea.duplicates FROM eb, ea
  UNION ALL SELECT 'negative_values', eb.negative_values, ea.negative_values FROM eb, ea
  UNION ALL SELECT 'invalid_types', eb.invalid_types, ea.invalid_types FROM eb, ea)
"""

USERS_QUALITY_REPORT_SQL = _QUALITY_CTES + "SELECT metric, before::BIGINT AS before, after::BIGINT AS after FROM users_report"

EVENTS_QUALITY_REPORT_SQL = _QUALITY_CTES + "SELECT metric, before::BIGINT AS before, after::BIGINT AS after FROM events_report"

QUALITY_SCORECARD_SQL = _QUALITY_CTES + """
SELECT table_name, metric, before::BIGINT AS before, after::BIGINT AS after, (metric = 'rows' OR after = 0) AS ok
FROM (SELECT 'users' AS table_name, * FROM users_report UNION ALL SELECT 'events', * FROM events_report)
"""

PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS rows FROM {t} GROUP BY {k} "
    f"HAVING {k} IS NULL OR count(*) > 1"
    for t, k in (("app_users", "user_id"), ("app_events", "event_id"),
                 ("app_sessions", "session_id"), ("app_payments", "payment_id"))
)

FOREIGN_KEY_AUDIT_SQL = CLEAN_CTES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS row_id, user_id FROM {t} c "
    f"WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_users u WHERE u.user_id = c.user_id)"
    for t, k in (("app_events", "event_id"), ("app_sessions", "session_id"), ("app_payments", "payment_id"))
)

LENGTH_AUDIT_SQL = """
SELECT event_id, event_type, length(event_type)::INTEGER AS type_length FROM app_events WHERE length(event_type) > 30
"""

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("app_users", "app_events", "app_sessions", "app_payments", "session_import")
)

DISTINCT_USERS_BY_TABLE_SQL = CLEAN_CTES_SQL + """
SELECT 'users' AS table_name, count(DISTINCT user_id) AS users FROM clean_users
UNION ALL SELECT 'events', count(DISTINCT user_id) FROM clean_events
UNION ALL SELECT 'payments', count(DISTINCT user_id) FROM clean_payments
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS rows FROM app_events GROUP BY event_type ORDER BY rows DESC, event_type NULLS LAST
"""

EVENT_TYPE_LIST_SQL = "SELECT DISTINCT event_type FROM app_events ORDER BY event_type NULLS LAST"
