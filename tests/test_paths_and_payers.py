"""Hand-worked paths, retention, revenue movements, dashboard cells, curves, group drop-off and scores."""

import datetime as dt

import numpy as np
import pytest

from funnelkit import schemas
from funnelkit.operators import dashboard, journeys, payers, scoring
from funnelkit.plans.dashboard_job import dashboard_extract_job
from funnelkit.plans.scoring_job import conversion_scoring_job
from tests.helpers import assert_same_rows, data_dir, duck_rows, spark_rows


def at(month, day, hour=0):
    return dt.datetime(2025, month, day, hour)


def events_of(spark, rows):
    return spark.createDataFrame([(i, u, kind, time, None) for i, (u, kind, time) in enumerate(rows)], schemas.CLEAN_EVENTS)


def payments_of(spark, rows):
    return spark.createDataFrame([(i, u, amount, status, time) for i, (u, amount, status, time) in enumerate(rows)], schemas.CLEAN_PAYMENTS)


def test_paths_follow_first_times_and_ties_the_funnel(spark):
    events = events_of(spark, [
        (1, "payment_success", at(1, 3)), (1, "signup", at(1, 1)), (1, "signup", at(1, 9)), (1, "payment_failed", at(1, 3)),
        (2, "trial_start", at(1, 1)), (2, "signup", at(1, 2)), (3, "signup", at(2, 2)), (3, "trial_start", at(2, 1)), (None, "signup", at(1, 1))])
    found = {x.path: tuple(x)[1:] for x in journeys.journey_paths(events, spark.createDataFrame([(3,), (8,)], "user_id long")).collect()}
    assert found == {"signup > payment_failed > payment_success": (1, pytest.approx(1 / 3), 0), "trial_start > signup": (2, pytest.approx(2 / 3), 1)}
    assert journeys.journey_paths(events.where("false"), spark.createDataFrame([], "user_id long")).count() == 0


def test_retention_and_movements(spark):
    payments = payments_of(spark, [
        (1, 10.0, "success", at(1, 5)), (1, 5.5, "successful", at(1, 31)), (1, 12.0, "success", at(2, 1)), (1, None, "success", at(4, 2)),
        (2, 20.0, "success", at(1, 9)), (2, 30.0, "success", at(4, 9)), (2, 99.0, "refunded", at(2, 9)), (3, 7.0, "success", at(5, 1)),
        (None, 50.0, "success", at(3, 1))])
    found = {(x.cohort_month.month, x.month_number): tuple(x)[2:] for x in payers.payer_cohort_retention(payments).collect()}
    assert found == {(1, 0): (2, 2, 1.0, 35.5), (1, 1): (2, 1, 0.5, 12.0), (1, 3): (2, 2, 1.0, 30.0), (5, 0): (1, 1, 1.0, 7.0)}
    moved = {x.month.month: tuple(x)[1:] for x in payers.revenue_movement(payments).collect()}
    #            payers, previous, new, returned, expansion, contraction, lost, revenue
    assert moved == {1: (2, 0.0, 35.5, 0.0, 0.0, 0.0, 0.0, 35.5), 2: (1, 35.5, 0.0, 0.0, 0.0, 3.5, 20.0, 12.0), 3: (0, 12.0, 0.0, 0.0, 0.0, 0.0, 12.0, 0.0),
                     4: (2, 0.0, 0.0, 30.0, 0.0, 0.0, 0.0, 30.0), 5: (1, 30.0, 7.0, 0.0, 0.0, 0.0, 30.0, 7.0)}
    assert payers.revenue_movement(payments.where("false")).count() == payers.payer_cohort_retention(payments.where("false")).count() == 0


@pytest.fixture()
def small(spark):
    user = lambda i, country, source: (i, at(1, i), country, "mobile", source, None, "pro")
    users = spark.createDataFrame([user(1, "US", "ads"), user(2, "US", None), user(3, None, "ads"), user(4, "US", "ads")], schemas.CLEAN_USERS)
    events = events_of(spark, [(u, "signup", at(1, u)) for u in (1, 2, 3, 4, 9)] + [(1, "onboarding_start", at(1, 2)), (3, "onboarding_start", at(1, 3))])
    return users, events, payments_of(spark, [(1, 10.0, "success", at(1, 3, 1)), (1, 5.0, "failed", at(1, 3)), (3, None, "success", at(1, 1)), (9, 8.0, "success", at(1, 12))])


def test_dashboard_cells_add_up(small):
    cells = {(x.country, x.traffic_source): x for x in dashboard.dashboard_extract(*small).collect()}
    assert {k: (x.users, x.signup, x.onboarding_started, x.ledger_payers, x.revenue) for k, x in cells.items()} == {
        ("US", "ads"): (2, 2, 1, 1, 10.0), ("US", None): (1, 1, 0, 0, 0.0), (None, "ads"): (1, 1, 1, 1, 0.0)}


def test_curve_counts_recent_signups_for_the_days_they_had(small):
    # The data ends on 12 January: user 4 had eight days, user 1 paid after two, user 3 before signing up.
    found = {(x.traffic_source, x.day): tuple(x)[2:] for x in dashboard.conversion_curve(*small).collect()}
    assert found == {("ads", 0): (3, 1, pytest.approx(1 / 3)), ("ads", 2): (2, 1, pytest.approx(2 / 3))}


def test_groups_are_held_against_the_rest(small):
    rows = dashboard.dropoff_diagnosis(*small[:2]).where("from_stage = 'signup'").collect()
    found = {tuple(x)[1:5]: tuple(x)[5:10] for x in rows}
    assert len(found) == 15 and found["US", None, None, None] == (3, 1, pytest.approx(1 / 3), 1.0, pytest.approx(2.0))
    assert found[None, "mobile", None, None] == (4, 2, 0.5, None, None)
    assert found["US", "mobile", "ads", "pro"][:2] == (2, 1) and (None, None, None, None) not in found


def test_dashboard_job_matches_reference_sql(spark):
    for _ in range(2):
        result = dashboard_extract_job(spark, data_dir("odd"))
    columns, expected = duck_rows(data_dir("odd"), dashboard.DASHBOARD_EXTRACT_SQL)
    assert result.columns == columns
    assert_same_rows(spark_rows(result), expected)


def auc(score, converted):
    _, place, count = np.unique(score, return_inverse=True, return_counts=True)
    rank, paid = (np.cumsum(count) - (count - 1) / 2)[place], np.array(converted) == 1
    return (rank[paid].sum() - paid.sum() * (paid.sum() + 1) / 2) / (paid.sum() * (~paid).sum())


def test_early_behaviour_ends_with_the_early_days(spark):
    user = lambda i: (i, at(3, 1), None, "mobile", None, None, "pro")
    users = spark.createDataFrame([user(i) for i in (1, 2, 3, 4, None)], schemas.CLEAN_USERS)
    events = events_of(spark, [(1, "trial_start", at(3, 7, 23)), (1, "payment_success", at(3, 8)), (2, "payment_success", at(3, 7, 23)),
                               (2, "payment_success", at(4, 1)), (3, "trial_start", at(3, 8)), (3, "signup", at(2, 1))])
    sessions = spark.createDataFrame([(1, 1, at(3, 2), 10.0, 1.0), (2, 1, at(3, 8), 10.0, 1.0)], schemas.CLEAN_SESSIONS)
    found = {x.user_id: x for x in scoring.early_behaviour(users, events, sessions).collect()}
    assert {i: (x.converted, x.did_trial_start, x.did_signup, round(np.expm1(x.sessions))) for i, x in found.items()} == {
        1: (1, 1.0, 0.0, 1), 3: (0, 0.0, 1.0, 0), 4: (0, 0.0, 0.0, 0)}


def test_scores_rank_later_users_and_match_their_outcomes(spark):
    folder = data_dir("sf0.01")
    rows = conversion_scoring_job(spark, folder).collect()
    score, converted = np.array([x.score for x in rows]), [x.converted for x in rows]
    _, kinds = duck_rows(folder, scoring.EARLY_TYPES_SQL)
    kinds = {user: (n, paid) for user, n, paid in kinds}
    assert {x.user_id: x.converted for x in rows} == {user: paid for user, (_, paid) in kinds.items()}
    assert auc(score, converted) >= auc([kinds[x.user_id][0] for x in rows], converted) > 0.8
    assert 0 <= score.min() and score.max() <= 1 and abs(score.mean() / np.mean(converted) - 1) < 0.3


def test_nothing_to_learn_from(spark):
    users = spark.createDataFrame([(i, at(3, 1), None, None, None, None, "pro") for i in range(3)], schemas.CLEAN_USERS)
    rows = scoring.early_behaviour(users, events_of(spark, []), spark.createDataFrame([], schemas.CLEAN_SESSIONS))
    model = scoring.fit_conversion(rows)
    assert [tuple(x)[1:] for x in scoring.score_conversion(rows, model).collect()] == [(0.5, 0)] * 3
