"""Audits, profiles and quality reports on a few raw rows whose results are worked out by hand."""

import pytest

from funnelkit import schemas
from funnelkit.operators import cleaning, quality

DAY = "2025-01-02"


@pytest.fixture(scope="module")
def raw(spark):
    user = lambda i, date, age, plan, seq: (i, date, "US", "mobile", "ads", age, plan, seq)
    users = [user(1, DAY, "30", "pro", 1), user(1, "bad", "x", None, 2), user(2, "bad", None, None, 3), user(None, DAY, "", "pro", 4), user(None, None, "5", "pro", 5)]
    event = lambda i, u, kind, time=DAY, value=None: (i, u, kind, time, value)
    events = [event(1, 1, "signup"), event(1, 1, "signup"), event(2, 1, "signup"), event(3, 1, "Signup", value=-2.0), event(4, None, "payment_failed", value=-1.0),
              event(5, 2, None, None), event(6, 3, "x" * 31), event(7, 3, "é" * 30), event(None, 3, "trial_start", value=0.0)]
    return spark.createDataFrame(users, schemas.RAW_USERS), spark.createDataFrame(events, schemas.RAW_EVENTS)


def rows(df):
    return [tuple(x) for x in df.collect()]


def test_keys_that_are_missing_or_repeated(raw):
    users, events = raw
    found = rows(quality.primary_key_audit({"u": (users, "user_id"), "e": (events, "event_id")}))
    assert sorted(found, key=str) == sorted([("u", 1, 2), ("u", None, 2), ("e", 1, 2), ("e", None, 1)], key=str)


@pytest.mark.parametrize("sent", [1_000_000, 0])
def test_rows_without_their_user(raw, monkeypatch, sent):
    monkeypatch.setattr(quality, "SENT_KEYS", sent)
    users, events = raw
    found = rows(quality.foreign_key_audit({"e": (events, "event_id")}, users))
    assert sorted(found, key=str) == sorted([("e", 6, 3), ("e", 7, 3), ("e", None, 3)], key=str)
    assert sorted(rows(quality.foreign_key_audit({"e": (events, "event_id")}, users.where("user_id = 2"))), key=str) == sorted(
        [("e", 1, 1), ("e", 1, 1), ("e", 2, 1), ("e", 3, 1), *found], key=str)


def test_types_that_are_too_long(raw):
    assert rows(quality.length_audit(raw[1], "event_type", 30, "event_id")) == [(6, "x" * 31, 31)]


def test_quality_before_and_after_cleaning(raw):
    users, events = raw
    by_user = quality.users_quality(users, cleaning.clean_users(users))
    # Of the five rows, user 1 and the first row without an id survive; only the latter lacks an age.
    assert rows(by_user) == [("rows", 5, 2), ("null_signup_date", 1, 0), ("null_age", 1, 1), ("null_plan_type", 2, 0), ("duplicate_user_ids", 2, 0)]
    by_event = quality.events_quality(events, cleaning.clean_events(events))
    assert rows(by_event) == [("rows", 9, 3), ("duplicates", 2, 0), ("negative_values", 2, 0), ("invalid_types", 4, 0)]
    card = {(t, m): ok for t, m, _, _, ok in rows(quality.quality_scorecard({"users": by_user, "events": by_event}))}
    assert len(card) == 9 and [k for k, ok in card.items() if not ok] == [("users", "null_age")]


def test_counts_and_lists(raw):
    users, events = raw
    assert sorted(rows(quality.row_counts({"u": users, "e": events, "none": users.where("false")}))) == [("e", 9), ("none", 0), ("u", 5)]
    assert sorted(rows(quality.distinct_users_by_table({"u": users, "e": events}))) == [("e", 3), ("u", 2)]
    counts = rows(quality.event_type_counts(events))
    assert counts == [("signup", 3), ("Signup", 1), ("payment_failed", 1), ("trial_start", 1), ("x" * 31, 1), ("é" * 30, 1), (None, 1)]
    assert [x for x, in rows(quality.event_type_list(events))] == ["Signup", "payment_failed", "signup", "trial_start", "x" * 31, "é" * 30, None]


def test_events_are_brought_together_by_key_before_they_are_grouped(raw):
    """Otherwise a task would hold the keys of a whole input split in memory."""
    _, events = raw
    for found in (cleaning.clean_events(events), quality.events_quality(events, events)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "RepartitionByExpression [user_id" in plan


def test_the_scorecard_counts_events_by_parts_of_their_keys(raw):
    users, events = raw
    card = quality.quality_scorecard({"users": quality.users_quality(users, users), "events": quality.events_quality(events, events)})
    assert card._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression [user_id") == 2
    assert {x.metric: x.before for x in card.collect() if x.table_name == "events"}["rows"] == events.count()
