"""Approximate reports stay inside their tolerances."""

import pytest

from funnelkit.plans import reports as R
from tests.helpers import data_dir, duck_rows
from funnelkit.operators.cleaning import VALID_SESSIONS_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_estimates_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = {r.stage: r.users for r in R.funnel_stages(spark, path).collect()}
    for r in R.funnel_stages_approx(spark, path).collect():
        assert abs(r.users_estimate - exact[r.stage]) <= 0.05 * exact[r.stage]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_user_estimates_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = {r.table_name: r.users for r in R.distinct_users_by_table(spark, path).collect()}
    for r in R.approx_distinct_users_by_table(spark, path).collect():
        assert abs(r.users_estimate - exact[r.table_name]) <= 0.05 * exact[r.table_name]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_estimates_within_rank_and_value_tolerance(spark, folder):
    path = data_dir(folder)
    approx = R.approx_session_medians(spark, path).first()
    exact = R.session_medians(spark, path).first()
    assert approx.rows == exact.rows
    for col, est, true in (("session_duration_sec", approx.median_duration, exact.median_duration),
                           ("pages_viewed", approx.median_pages, exact.median_pages)):
        assert abs(est - true) <= 0.05 * abs(true)
        _, counts = duck_rows(path, f"SELECT count(*) FILTER (WHERE {col} < {est}), "
                                    f"count(*) FILTER (WHERE {col} <= {est}), count({col}) "
                                    f"FROM ({VALID_SESSIONS_SQL})")
        below, at_or_below, n = counts[0]
        middle = (n - 1) / 2
        assert below - 0.01 * n <= middle <= at_or_below - 1 + 0.01 * n
