"""Hand-worked fixtures: a five-user product, the published funnel, and edge cases."""

import datetime as dt

import pytest

from funnelkit import schemas
from funnelkit.operators import activation, behavior, cohorts, funnel, segments
from funnelkit.operators.funnel import FUNNEL_STAGES


def day(n, seconds=0):
    return dt.datetime(2024, 1, n) + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def five(spark):
    users = spark.createDataFrame([
        (1, day(1), "US", "mobile", "ads", 30.0, "pro"),
        (2, day(1), "US", "mobile", "ads", 31.0, "pro"),
        (3, day(1), "DE", "desktop", "organic", 32.0, "basic"),
        (4, day(1), "DE", "desktop", None, 33.0, "basic"),
        (5, day(1), "FR", "tablet", "organic", 34.0, "team"),
    ], schemas.CLEAN_USERS)
    steps = ["signup", "onboarding_start", "onboarding_complete", "trial_start", "payment_initiated"]
    ev = []
    for uid, last in ((1, "payment_success"), (2, "payment_failed")):
        for kind, d in zip(steps + [last], [1, 1, 2, 3, 4, 5]):
            ev.append((uid, kind, day(d)))
    ev += [(3, "signup", day(1)), (3, "onboarding_start", day(1)), (3, "payment_success", day(6)),
           (4, "signup", day(1))]
    events = spark.createDataFrame([(i, u, k, t, None) for i, (u, k, t) in enumerate(ev)], schemas.CLEAN_EVENTS)
    sessions = spark.createDataFrame([
        (10, 1, day(2), 100.0, 1.0), (11, 1, day(3), 200.0, 2.0), (12, 1, day(4), 300.0, 3.0),
        (20, 2, day(2, -1), 50.0, 4.0), (21, 2, day(4, 1), 150.0, 6.0),
        (30, 3, day(2), 60.0, 2.0),
    ], schemas.CLEAN_SESSIONS)
    payments = spark.createDataFrame([
        (100, 1, 100.0, "success", day(5)), (101, 1, 50.0, "success", day(7)), (102, 1, None, "success", day(8)),
        (200, 2, 80.0, "failed", day(5)), (201, 2, 80.0, "failed", day(6)),
        (300, 3, 40.0, "pending", day(6)),
        (400, 4, 30.0, "success", day(3)),
    ], schemas.CLEAN_PAYMENTS)
    return users, events, sessions, payments


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cohorts(five):
    users, events, sessions, payments = five
    assert sorted(r[0] for r in rows(cohorts.paid_users_events(events))) == [1, 3]
    assert sorted(r[0] for r in rows(cohorts.paid_users_ledger(payments))) == [1, 4]


def test_funnel(five):
    _, events, _, payments = five
    f = rows(funnel.funnel_stages(events))
    assert [r[2] for r in f] == [4, 3, 2, 2, 2, 2]
    assert [r[4] for r in f] == [25.0, 33.3, 0.0, 0.0, 0.0, None]
    assert rows(funnel.funnel_counts_wide(events)) == [(4, 2, 2, 2)]
    assert rows(funnel.funnel_conversion_rates(events, payments)) == [(4, 2, 2, 2, 0.5, 1.0, 1.0)]
    assert rows(funnel.time_to_convert(events, payments)) == [(2, 259200.0)]


def test_segments(five):
    users, events, _, payments = five
    paid = cohorts.paid_users_events(events)
    got = {r[0]: r[1:] for r in rows(segments.segment_conversion(users, paid, "device"))}
    assert got == {"tablet": (1, 0, 0.0, 1.0), "desktop": (2, 1, 50.0, 2.0), "mobile": (2, 1, 50.0, 2.0)}
    got = {r[0]: r[1:] for r in rows(segments.signup_conversion(users, events, cohorts.paid_users_ledger(payments),
                                                                "device"))}
    assert got == {"desktop": (2, 1, 0.5), "mobile": (2, 1, 0.5), "tablet": (0, 0, None)}


def test_behavior(five):
    users, events, sessions, payments = five
    got = rows(behavior.behavior_by_conversion(users, sessions, cohorts.paid_users_events(events)))
    assert got == [(0, 0.67, 33.33, 3.33), (1, 2.0, 130.0, 4.0)]
    ledger = cohorts.paid_users_ledger(payments)
    true = behavior.engagement_conversion(behavior.user_behavior(users, sessions, payments, ledger))
    assert rows(true) == [("high_engagement", 1, 1, 1.0), ("low_engagement", 4, 1, 0.25)]
    inflated = behavior.engagement_conversion(
        behavior.user_behavior(users, sessions, payments, ledger, multiply_by_payments=True))
    assert rows(inflated) == [("high_engagement", 2, 1, 0.5), ("low_engagement", 3, 1, pytest.approx(1 / 3))]


def test_activation(five):
    users, events, sessions, _ = five
    early = activation.early_sessions(events, sessions)
    assert rows(early) == [(1, 3)]
    lift = rows(activation.activation_lift(users, early, cohorts.paid_users_events(events)))
    assert lift == [("3+ sessions in 2 days post-onboarding", 0.25, 1.0, 4.0)]


def test_published_funnel(spark):
    counts = [5000, 3930, 2073, 1301, 506, 392]
    parts = [spark.range(1, n + 1).selectExpr("id AS user_id", f"'{kind}' AS event_type")
             for n, (_, kind) in zip(counts, FUNNEL_STAGES)]
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    got = rows(funnel.funnel_stages(events))
    assert [r[2] for r in got] == counts
    assert [r[3] for r in got] == [100.0, 78.6, 41.5, 26.0, 10.1, 7.8]
    assert [r[4] for r in got] == [21.4, 47.3, 37.2, 61.1, 22.5, None]
    assert [r[5] for r in got] == [None, 21.4, 47.3, 37.2, 61.1, 22.5]


def test_half_even_rounding_of_rates(spark):
    users = spark.range(1, 17).selectExpr("id AS user_id", "'mobile' AS device")
    paid = spark.createDataFrame([(1,)], "user_id long")
    assert rows(segments.segment_conversion(users, paid, "device")) == [("mobile", 16, 1, 6.2, 16.0)]


def test_growing_stage_gives_negative_dropoff(spark):
    events = spark.createDataFrame(
        [(1, "signup"), (2, "signup"), (1, "onboarding_start"), (2, "onboarding_start"), (3, "onboarding_start")],
        "user_id long, event_type string")
    assert rows(funnel.funnel_stages(events))[0][4] == -50.0


def test_no_events_gives_six_empty_stages(spark):
    events = spark.createDataFrame([], schemas.CLEAN_EVENTS)
    got = rows(funnel.funnel_stages(events))
    assert [(r[2], r[3], r[4]) for r in got] == [(0, None, None)] * 6


def test_everyone_activated_and_converted(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    early = spark.createDataFrame([(1, 3), (2, 5)], "user_id long, early_sessions long")
    got = rows(activation.activation_lift(users, early, users))
    assert got[0][1:] == (0.001, 1.0, 1000.0)


def test_cohort_funnel_and_stage_gaps_by_hand(spark):
    from funnelkit.operators import funnel as FN

    # 2024-01-07 is a Sunday and 2024-01-08 a Monday: users 1 and 2 fall in different weeks.
    users = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 7, 23, 59), "US", "mobile", "ads", 30.0, "pro"),
        (2, dt.datetime(2024, 1, 8, 0, 0), "US", "mobile", "ads", 31.0, "pro"),
        (3, dt.datetime(2024, 1, 9), "DE", "desktop", None, None, "unknown"),
        (None, dt.datetime(2024, 1, 9), "DE", "desktop", None, None, "unknown"),
    ], schemas.CLEAN_USERS)
    ev = [
        (1, "signup", dt.datetime(2024, 1, 8, 0, 0)), (1, "signup", dt.datetime(2024, 1, 8, 6, 0)),
        (1, "onboarding_start", dt.datetime(2024, 1, 8, 3, 0)),
        (2, "signup", dt.datetime(2024, 1, 8, 2, 0)), (2, "onboarding_start", dt.datetime(2024, 1, 8, 1, 0)),
        (2, "trial_start", dt.datetime(2024, 1, 9)),
        (9, "signup", dt.datetime(2024, 1, 8)),  # user missing from the user table
        (None, "signup", dt.datetime(2024, 1, 8)),
    ]
    events = spark.createDataFrame([(i, u, k, t, None) for i, (u, k, t) in enumerate(ev)], schemas.CLEAN_EVENTS)

    rows = [(r.signup_week, r.cohort_users, r.stage, r.users, r.pct_of_cohort)
            for r in FN.signup_cohort_funnel(users, events).collect()]
    week1, week2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert rows[:6] == [(week1, 1, "signup", 1, 100.0), (week1, 1, "onboarding_started", 1, 100.0),
                        (week1, 1, "onboarding_completed", 0, 0.0), (week1, 1, "trial_started", 0, 0.0),
                        (week1, 1, "payment_initiated", 0, 0.0), (week1, 1, "payment_success", 0, 0.0)]
    assert [(r[0], r[1], r[2], r[3]) for r in rows[6:8]] == [(week2, 2, "signup", 1), (week2, 2, "onboarding_started", 1)]
    assert rows[8][3] == 0 and rows[9][3] == 1 and rows[8][4] == 0.0 and rows[9][4] == 50.0
    assert len(rows) == 12

    gaps = {r.stage: r for r in FN.stage_time_gaps(events).collect()}
    # User 1: first signup 00:00, onboarding 03:00 (+3 h); user 2 started onboarding before signing up (-1 h).
    assert (gaps["signup"].users, gaps["signup"].in_order_users) == (2, 1)
    assert gaps["signup"].median_gap_hours == 3.0 and gaps["signup"].avg_gap_hours == 3.0
    assert gaps["onboarding_started"].users == 0 and gaps["onboarding_started"].median_gap_hours is None
    assert [r.stage_order for r in FN.stage_time_gaps(events).collect()] == [1, 2, 3, 4, 5]
