"""Cleaning of the raw exports: text normalisation, strict parsing, keep-first dedup,
negative-value handling and median imputation.

Every step is a column expression or a single aggregation, so the cleaners run as
one scan with at most one shuffle each:

* keep-first dedup is an aggregation of each column by the smallest order value,
  with map-side partial merge, rather than a window, so a
  key that holds a third of the rows is combined inside each map task before
  it is shuffled (events, whose keys hardly repeat, are shuffled first);
* the median fill is a scalar subquery: Spark computes the medians once and
  inlines the single resulting value into the projection, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.numeric import non_negative, null_below_zero
from funnelkit.functions.parsing import parse_decimal, parse_timestamp, strip_spaces
from funnelkit.operators.medians import exact_medians

# The seven event types a clean event log may hold, exact text.
VALID_EVENT_TYPES = (
    "signup",
    "onboarding_start",
    "onboarding_complete",
    "trial_start",
    "payment_initiated",
    "payment_success",
    "payment_failed",
)

# Whole-value device aliases applied after trimming and lower-casing.
DEVICE_ALIASES = {"mob": "mobile"}

# Key of the event dedup: user, raw type text and parsed time.
EVENT_KEY = ("user_id", "event_type", "event_time")

EVENT_PARTS = 200
"""Parts of an event log by key; a task holds the keys of one part in memory."""


# ---------------------------------------------------------------------------
# Column-level steps


def normalize_text(df: DataFrame, col: str, case: str) -> DataFrame:
    """Strip outer white space of any kind, then upper- or lower-case; NULL stays NULL."""
    stripped = strip_spaces(col)
    cased = F.upper(stripped) if case == "upper" else F.lower(stripped)
    return df.withColumn(col, cased)


def map_aliases(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values by their canonical spelling, e.g. mob -> mobile."""
    expr = F.col(col)
    for alias, canonical in mapping.items():
        expr = F.when(F.col(col) == alias, F.lit(canonical)).otherwise(expr)
    return df.withColumn(col, expr)


def coerce_timestamp(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Parse time text strictly into TIMESTAMP_NTZ; unparseable text becomes NULL."""
    return df.withColumn(out or col, parse_timestamp(col))


def coerce_numeric(df: DataFrame, col: str) -> DataFrame:
    """Parse number text into DOUBLE; empty, non-numeric and NaN text becomes NULL."""
    return df.withColumn(col, parse_decimal(col))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs with constants per column."""
    return df.fillna(dict(values))


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows lacking any of the required columns."""
    return df.dropna(subset=list(cols))


def keep_allowed(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose value is exactly one of ``values``; NULL is rejected."""
    return df.where(F.col(col).isin(list(values)))


def null_negatives(df: DataFrame, cols: Sequence[str], nan_is_null: bool = False) -> DataFrame:
    """Turn negative measures into NULL, keeping the row; optionally NaN too."""
    rule = non_negative if nan_is_null else null_below_zero
    return df.withColumns({c: rule(c) for c in cols})


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order_by``; NULL keys form one group.

    ``order_by`` is never NULL, and rows equal in it are copies.  Each column is an
    aggregate of its own, combined before the shuffle, so columns that a report
    doesn't use are never read; numbers alone need no sorting.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    firsts = [F.min_by(c, order_by).alias(c) for c in rest]
    return df.groupBy(*keys).agg(F.min(order_by).alias(order_by), *firsts).select(*df.columns)


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the exact median of each column (mean of the two middle values).

    Computed by ``operators.medians.exact_medians``, whose single-task work is
    limited to the values next to the middle rank.
    """
    return exact_medians(df, cols)


def impute_median(df: DataFrame, cols: Sequence[str], over: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the exact median of the column over all rows of ``df``, or of ``over``.

    All medians come from one scalar subquery (a single struct value) that
    Spark evaluates once and inlines; a column with no values stays NULL.
    """
    medians = column_medians(over or df, cols).select(F.struct(*cols).alias("m")).scalar()
    return df.select(*[
        F.coalesce(F.col(c), medians.getField(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def _first_present(df: DataFrame, *names: str) -> str:
    for n in names:
        if n in df.columns:
            return n
    raise ValueError(f"none of {names} in {df.columns}")


# ---------------------------------------------------------------------------
# Table cleaners


def clean_users(raw: DataFrame, order_by: str = "load_seq") -> DataFrame:
    """Clean the user export.

    Keep each user's first row by ``order_by`` (NULL ids form one group), and only
    then drop it when its signup date does not parse, so a user whose first row
    is bad is lost even if a later copy is good.  Country is trimmed and
    upper-cased, device trimmed, lower-cased and ``mob`` mapped to ``mobile``,
    age parsed as a number, and a missing plan becomes ``unknown``.
    """
    first = dedup_keep_first(raw, ["user_id"], order_by)
    out = (
        first.transform(normalize_text, "country", "upper")
        .transform(normalize_text, "device", "lower")
        .transform(map_aliases, "device", DEVICE_ALIASES)
        .transform(coerce_timestamp, "signup_date")
        .transform(coerce_numeric, "age")
        .transform(fill_constant, {"plan_type": "unknown"})
        .transform(require_not_null, ["signup_date"])
    )
    return out.select("user_id", "signup_date", "country", "device", "traffic_source", "age", "plan_type")


def valid_events(raw: DataFrame) -> DataFrame:
    """Events with a parsed time and a valid type, repeats included.

    Enough for counts of distinct users, which repeated events can't change.
    """
    return (
        raw.transform(coerce_timestamp, "event_time")
        .transform(require_not_null, ["event_time"])
        .transform(keep_allowed, "event_type", VALID_EVENT_TYPES)
    )


def parted_by_key(events: DataFrame) -> DataFrame:
    """Events with equal keys brought together, before they are grouped.

    Hardly any key of an event log repeats.  Combining rows before the shuffle would hold
    the keys of a whole input split in memory and save nothing.  The number of parts is
    given, so that small ones aren't joined to larger ones again.
    """
    return events.repartition(EVENT_PARTS, *EVENT_KEY)


def clean_events(raw: DataFrame, order_by: str = "event_id") -> DataFrame:
    """Clean the event log.

    Parse times and drop rows without one; among rows equal in user, raw type and
    parsed time keep the smallest event id (and its value); keep the seven valid
    types; negative values become NULL.  The type filter runs before the dedup:
    the type is part of the dedup key, so the result is the same and fewer rows
    are shuffled.
    """
    events = valid_events(raw).select("event_id", "user_id", "event_type", "event_time", "event_value")
    firsts = dedup_keep_first(parted_by_key(events), list(EVENT_KEY), order_by)
    return firsts.transform(null_negatives, ["event_value"])


def sessions_with_valid_start(raw: DataFrame) -> DataFrame:
    """Parse session starts and measures, dropping sessions without a start.

    Negative or NaN measures become NULL.  Accepts ``duration_seconds`` or
    ``session_duration_sec`` and emits ``session_duration_sec``.
    """
    duration = _first_present(raw, "duration_seconds", "session_duration_sec")
    return (
        raw.withColumnRenamed(duration, "session_duration_sec")
        .transform(coerce_timestamp, "session_start")
        .transform(null_negatives, ["session_duration_sec", "pages_viewed"], nan_is_null=True)
        .transform(require_not_null, ["session_start"])
        .select("session_id", "user_id", "session_start", "session_duration_sec", "pages_viewed")
    )


def clean_sessions(raw: DataFrame, medians_of: DataFrame | None = None) -> DataFrame:
    """Clean the session export: parse starts, null bad measures, drop start-less
    sessions, then fill missing measures with the medians of the surviving rows,
    or of those of another raw table.  There is no dedup; repeated rows stay."""
    over = None if medians_of is None else sessions_with_valid_start(medians_of)
    return impute_median(sessions_with_valid_start(raw), ["session_duration_sec", "pages_viewed"], over)


def clean_payments(raw: DataFrame) -> DataFrame:
    """Clean the payment ledger: parse dates and drop date-less rows, trim and
    lower-case the status, null negative amounts.  No dedup and no imputation.
    Accepts ``status`` or ``payment_status`` and emits ``payment_status``."""
    status = _first_present(raw, "status", "payment_status")
    return (
        raw.withColumnRenamed(status, "payment_status")
        .transform(coerce_timestamp, "payment_date")
        .transform(require_not_null, ["payment_date"])
        .transform(normalize_text, "payment_status", "lower")
        .transform(null_negatives, ["amount"])
        .select("payment_id", "user_id", "amount", "payment_status", "payment_date")
    )


def session_medians(raw: DataFrame) -> DataFrame:
    """Exact medians of duration and pages over sessions with a valid start.

    ``rows`` counts those sessions.
    """
    valid = sessions_with_valid_start(raw)
    medians = column_medians(valid, ["session_duration_sec", "pages_viewed"]).select(
        F.struct("session_duration_sec", "pages_viewed").alias("m")).scalar()
    return valid.agg(F.count("*").alias("rows")).select(
        "rows",
        medians.getField("session_duration_sec").alias("median_duration"),
        medians.getField("pages_viewed").alias("median_pages"),
    )


def approx_session_medians(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate medians with a bounded-memory quantile sketch.

    ``percentile_approx`` with accuracy A has a rank error of at most 1/A of the
    count, far inside a 1% rank tolerance; its state is a fixed-size sketch per
    task, so it runs over any session history.
    """
    def middle(column: str) -> Column:
        # One sketch answers for both middle values of an even number; of an odd one they are the same.
        two = F.percentile_approx(column, [0.5, 0.5 + 1e-9], accuracy)
        return ((two[0] + two[1]) / 2).cast("double")

    valid = sessions_with_valid_start(raw)
    return valid.agg(
        F.count("*").alias("rows"),
        middle("session_duration_sec").alias("median_duration"),
        middle("pages_viewed").alias("median_pages"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaners, used by the tests as an independent
# statement of the same rules.  Each constant is a SELECT over the raw views.

_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}\x0B\x{{85}}]+|[\s\p{{Z}}\x0B\x{{85}}]+$', '', 'g')"
_TS = ("CASE WHEN regexp_full_match(" + _TRIM + ", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
       "THEN TRY_CAST(replace(" + _TRIM + ", 'T', ' ') AS TIMESTAMP) END")
_NUM = ("CASE WHEN regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST(" + _TRIM + " AS DOUBLE) END")


def sql_trim(x: str) -> str:
    return _TRIM.format(x=x)


def sql_timestamp(x: str) -> str:
    return _TS.format(x=x)


def sql_number(x: str) -> str:
    return _NUM.format(x=x)


CLEAN_USERS_SQL = f"""
SELECT user_id,
       {sql_timestamp('signup_date')} AS signup_date,
       upper({sql_trim('country')}) AS country,
       CASE WHEN lower({sql_trim('device')}) = 'mob' THEN 'mobile' ELSE lower({sql_trim('device')}) END AS device,
       traffic_source,
       {sql_number('age')} AS age,
       coalesce(plan_type, 'unknown') AS plan_type
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY load_seq) AS rn FROM app_users)
WHERE rn = 1 AND {sql_timestamp('signup_date')} IS NOT NULL
"""

CLEAN_EVENTS_SQL = f"""
SELECT event_id, user_id, event_type, event_time,
       CASE WHEN event_value < 0 THEN NULL ELSE event_value END AS event_value
FROM (
  SELECT event_id, user_id, event_type, ts AS event_time, event_value,
         row_number() OVER (PARTITION BY user_id, event_type, ts ORDER BY event_id) AS rn
  FROM (SELECT *, {sql_timestamp('event_time')} AS ts FROM app_events)
  WHERE ts IS NOT NULL
)
WHERE rn = 1 AND event_type IN ('signup', 'onboarding_start', 'onboarding_complete', 'trial_start',
                                 'payment_initiated', 'payment_success', 'payment_failed')
"""

VALID_SESSIONS_SQL = f"""
SELECT session_id, user_id, {sql_timestamp('session_start')} AS session_start,
       CASE WHEN isnan(duration_seconds) OR duration_seconds < 0 THEN NULL ELSE duration_seconds END AS session_duration_sec,
       CASE WHEN isnan(pages_viewed) OR pages_viewed < 0 THEN NULL ELSE pages_viewed END AS pages_viewed
FROM app_sessions
WHERE {sql_timestamp('session_start')} IS NOT NULL
"""

CLEAN_SESSIONS_SQL = f"""
SELECT v.session_id, v.user_id, v.session_start,
       coalesce(v.session_duration_sec, m.md) AS session_duration_sec,
       coalesce(v.pages_viewed, m.mp) AS pages_viewed
FROM ({VALID_SESSIONS_SQL}) v
CROSS JOIN (SELECT median(session_duration_sec) AS md, median(pages_viewed) AS mp FROM ({VALID_SESSIONS_SQL})) m
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT payment_id, user_id,
       CASE WHEN amount < 0 THEN NULL ELSE amount END AS amount,
       lower({sql_trim('status')}) AS payment_status,
       {sql_timestamp('payment_date')} AS payment_date
FROM app_payments
WHERE {sql_timestamp('payment_date')} IS NOT NULL
"""

SESSION_MEDIANS_SQL = f"""
SELECT count(*) AS rows, median(session_duration_sec)::DOUBLE AS median_duration,
       median(pages_viewed)::DOUBLE AS median_pages
FROM ({VALID_SESSIONS_SQL})
"""

# The clean tables as a WITH prefix for queries built on them.
CLEAN_CTES_SQL = f"""
WITH clean_users AS ({CLEAN_USERS_SQL}),
clean_events AS ({CLEAN_EVENTS_SQL}),
clean_sessions AS ({CLEAN_SESSIONS_SQL}),
clean_payments AS ({CLEAN_PAYMENTS_SQL}),
paid_users_events AS (SELECT DISTINCT user_id FROM clean_events
                      WHERE event_type = 'payment_success' AND user_id IS NOT NULL),
paid_users_ledger AS (SELECT DISTINCT user_id FROM clean_payments
                      WHERE payment_status IN ('success', 'successful') AND user_id IS NOT NULL)
"""
