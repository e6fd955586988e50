"""The cleaners against their reference SQL, on the sample tables and the odd copy."""

import pytest

from funnelkit.operators import cleaning as C
from funnelkit.sources.tables import read_raw
from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]

CASES = [
    ("app_users", C.clean_users, C.CLEAN_USERS_SQL),
    ("app_events", C.clean_events, C.CLEAN_EVENTS_SQL),
    ("app_sessions", C.clean_sessions, C.CLEAN_SESSIONS_SQL),
    ("app_payments", C.clean_payments, C.CLEAN_PAYMENTS_SQL),
    ("app_sessions", C.session_medians, C.SESSION_MEDIANS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("table,cleaner,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_cleaner_matches_reference_sql(spark, folder, table, cleaner, sql):
    path = data_dir(folder)
    result = cleaner(read_raw(spark, path, table))
    cols, expected = duck_rows(path, sql)
    assert result.columns == cols
    assert_same_rows(spark_rows(result), expected)


def test_edge_values(spark):
    users = spark.createDataFrame(
        [
            (1, " 2024-01-02 ", " us ", " MOB\t", "ads", "33.0", None, 1),
            (1, "2024-01-01", "DUP", "mobile", "ads", "1", "pro", 2),
            (2, "2024-02-30", "de", "mobi", None, "abc", "pro", 3),
            (3, "2024-03-01T10:00:00", "NA", None, "email", "NaN", "basic", 4),
            (4, "2024-03-01", "fr", "Desktop", "email", "-3", "team", 5),
            (None, "2024-03-01", "fr", "tablet", "email", "", "team", 6),
        ],
        "user_id long, signup_date string, country string, device string, traffic_source string, "
        "age string, plan_type string, load_seq long",
    )
    rows = {r.user_id: r for r in C.clean_users(users).collect()}
    assert set(rows) == {1, 3, 4, None}
    assert rows[1].country == "US" and rows[1].device == "mobile" and rows[1].age == 33.0
    assert rows[1].plan_type == "unknown"
    assert rows[3].country == "NA" and rows[3].device is None and rows[3].age is None
    assert rows[4].age == -3.0 and rows[4].device == "desktop"
    assert rows[None].age is None


def test_events_dedup_keeps_smallest_id(spark):
    events = spark.createDataFrame(
        [
            (5, 1, "signup", "2024-01-01", 1.0),
            (3, 1, "signup", "2024-01-01 00:00:00", 2.0),
            (4, 1, "Signup", "2024-01-01", 1.0),
            (6, 1, "trial_start", "2024-01-02", -1.0),
            (7, None, "trial_start", "2024-01-02", 0.0),
            (8, None, "trial_start", "2024-01-02", 5.0),
            (9, 2, None, "2024-01-02", 5.0),
            (10, 2, "trial_start", "bad", 5.0),
        ],
        "event_id long, user_id long, event_type string, event_time string, event_value double",
    )
    got = sorted((r.event_id, r.event_value) for r in C.clean_events(events).collect())
    assert got == [(3, 2.0), (6, None), (7, 0.0)]


def test_session_median_fill(spark):
    sessions = spark.createDataFrame(
        [
            (1, 1, "2024-01-01", 1.0, 1.0),
            (2, 1, "2024-01-01", 2.0, 1.0),
            (3, 1, "2024-01-01", 3.0, 1.0),
            (4, 1, "2024-01-01", 10.0, 1.0),
            (5, 1, "2024-01-01", -5.0, 1.0),
            (6, 1, "2024-01-01", None, 1.0),
            (7, 1, "bad", 999.0, 1.0),
            (8, 1, "2024-01-01", float("nan"), 1.0),
        ],
        "session_id long, user_id long, session_start string, duration_seconds double, pages_viewed double",
    )
    got = {r.session_id: r.session_duration_sec for r in C.clean_sessions(sessions).collect()}
    assert 7 not in got
    assert got[5] == 2.5 and got[6] == 2.5 and got[8] == 2.5 and got[4] == 10.0


def test_payment_status_normalized(spark):
    payments = spark.createDataFrame(
        [(1, 1, 10.0, " SUCCESS ", "2024-01-01"), (2, 1, -1.0, "successful\t", "2024-01-01"),
         (3, 1, 5.0, "failed", "bad")],
        "payment_id long, user_id long, amount double, status string, payment_date string",
    )
    got = sorted((r.payment_id, r.amount, r.payment_status) for r in C.clean_payments(payments).collect())
    assert got == [(1, 10.0, "success"), (2, None, "successful")]
