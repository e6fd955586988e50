"""Property checks: the bucketed activation window against brute force, and invariances."""

import datetime as dt
import random

from funnelkit import schemas
from funnelkit.operators import activation, cleaning, funnel
from funnelkit.sources.tables import read_raw
from tests.helpers import assert_same_rows, data_dir, spark_rows

DAY = 86400


def brute_force_units(anchors, sessions, unit, max_units):
    """Smallest d in 1..max_units with an anchor in [s - d*unit, s], by trying every pair."""
    out = {}
    for uid, sid, s in sessions:
        best = None
        for auid, a in anchors:
            if auid != uid or a > s:
                continue
            gap = (s - a).total_seconds()
            d = max(1, -(-int(gap) // unit)) if gap > 0 else 1
            if d <= max_units and (best is None or d < best):
                best = d
        if best is not None:
            out[(uid, sid)] = min(out.get((uid, sid), best), best)
    return out


def test_window_units_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    anchors, sessions = [], []
    for uid in range(1, 40):
        for _ in range(rng.randint(0, 6)):
            # Times on and next to whole days, where bucket edges are.
            anchors.append((uid, base + dt.timedelta(days=rng.randint(0, 20), seconds=rng.choice([0, 1, -1, 43200]))))
        for sid in range(rng.randint(0, 12)):
            sessions.append((uid, uid * 100 + sid,
                             base + dt.timedelta(days=rng.randint(0, 25), seconds=rng.choice([0, 1, -1, 3600, 86399]))))
    events = spark.createDataFrame([(i, u, "onboarding_complete", t, None) for i, (u, t) in enumerate(anchors)],
                                   schemas.CLEAN_EVENTS)
    sess = spark.createDataFrame([(sid, u, t, 1.0, 1.0) for u, sid, t in sessions], schemas.CLEAN_SESSIONS)
    for unit_days, max_units in ((1, 7), (2, 1), (3, 2)):
        got = {(r.user_id, r.session_id): r.units for r in
               activation.session_window_units(events, sess, unit_days * DAY, max_units).collect()}
        want = brute_force_units(anchors, sessions, unit_days * DAY, max_units)
        assert got == want, (unit_days, max_units)


def test_funnel_ignores_repeated_events(spark):
    events = cleaning.clean_events(read_raw(spark, data_dir("sf0.001"), "app_events"))
    doubled = events.unionByName(events)
    assert spark_rows(funnel.funnel_stages(doubled)) == spark_rows(funnel.funnel_stages(events))


def test_cleaning_ignores_partitioning(spark):
    raw = read_raw(spark, data_dir("odd"), "app_events")
    a = cleaning.clean_events(raw)
    b = cleaning.clean_events(raw.repartition(13).sortWithinPartitions("event_value"))
    assert_same_rows(spark_rows(a), spark_rows(b))
    users = read_raw(spark, data_dir("odd"), "app_users")
    assert_same_rows(spark_rows(cleaning.clean_users(users)),
                     spark_rows(cleaning.clean_users(users.repartition(7, "country"))))


def test_wider_window_never_lowers_counts(spark):
    folder = data_dir("sf0.001")
    events = cleaning.clean_events(read_raw(spark, folder, "app_events"))
    sessions = cleaning.clean_sessions(read_raw(spark, folder, "app_sessions"))
    counts = activation.early_session_counts(events, sessions, range(1, 8)).collect()
    for r in counts:
        values = [r[f"early_{d}"] for d in range(1, 8)]
        assert values == sorted(values)


def test_exact_median_matches_spark_median_on_skewed_data(spark):
    from pyspark.sql import functions as F

    from funnelkit.operators.medians import exact_medians

    rng = random.Random(3)
    rows = [(rng.lognormvariate(3, 2), float(rng.choice([1, 2, 2, 3]))) for _ in range(20000)]
    rows += [(None, None), (5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    want = df.agg(F.median("a"), F.median("b")).first()
    for accuracy in (10, 1000, 100000):
        got = exact_medians(df, ["a", "b"], accuracy).first()
        assert (got.a, got.b) == (want[0], want[1]), accuracy


def test_exact_median_small_inputs(spark):
    from funnelkit.operators.medians import exact_medians

    for values, want in (([1.0, 2.0, 3.0, 10.0], 2.5), ([7.0], 7.0), ([], None), ([2.0, 2.0], 2.0)):
        df = spark.createDataFrame([(v,) for v in values], "a double")
        assert exact_medians(df, ["a"]).first().a == want


def test_group_medians_match_brute_force(spark):
    from funnelkit.operators.medians import group_medians

    rng = random.Random(11)
    rows = []
    # One group holds most rows (a hot key), others are tiny, tied, even-sized or all NULL.
    rows += [("hot", rng.choice([rng.gauss(0, 5), -1.0, 0.0, 0.0])) for _ in range(15000)]
    rows += [("single", 4.5), ("pair", 1.0), ("pair", 8.0), ("ties", 2.0), ("ties", 2.0), ("ties", 2.0)]
    rows += [("empty", None), ("empty", None), (None, 3.0), ("neg", -7.25), ("neg", -1.0), ("neg", -3.5)]
    df = spark.createDataFrame(rows, "g string, v double")

    def brute(vals):
        vals = sorted(vals)
        n = len(vals)
        return (vals[(n - 1) // 2] + vals[n // 2]) / 2

    groups = {}
    for g, v in rows:
        if g is not None and v is not None:
            groups.setdefault(g, []).append(v)
    want = {g: brute(vals) for g, vals in groups.items()}
    for accuracy in (10, 100000):
        got = {r["g"]: r["median"] for r in group_medians(df, "g", "v", accuracy).collect()}
        assert got == want, accuracy
