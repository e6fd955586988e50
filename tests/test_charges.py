"""Matching of payment events and charges against a search for the closest pair, one after the other."""

import datetime as dt
import random

from funnelkit import schemas
from funnelkit.operators.charges import charge_matching
from funnelkit.operators.cleaning import clean_events, clean_payments
from funnelkit.sources.tables import read_raw
from tests.helpers import data_dir


def closest_first(events, payments):
    """(event, payment) ids by always taking the closest pair left."""
    near = sorted((abs((p[4] - e[3]).total_seconds()), e[0], p[0]) for e in events for p in payments
                  if e[1] is not None and e[1] == p[1] and abs((p[4] - e[3]).total_seconds()) <= 86_400)
    pairs, taken = set(), set()
    for _, e, p in near:
        if ("e", e) not in taken and ("p", p) not in taken:
            taken |= {("e", e), ("p", p)}
            pairs.add((e, p))
    return pairs


def check(found, events, payments):
    pairs = closest_first(events, payments)
    rows = [tuple(x) for x in found.collect()]
    assert {(x[0], x[1]) for x in rows if x[3] == "matched"} == pairs
    assert sorted(x[0] for x in rows if x[0] is not None) == sorted(e[0] for e in events)
    assert sorted(x[1] for x in rows if x[1] is not None) == sorted(p[0] for p in payments)
    by_event, by_payment = {e[0]: e for e in events}, {p[0]: p for p in payments}
    for event, payment, user, result, gap, value, amount in rows:
        e, p = by_event.get(event), by_payment.get(payment)
        assert result == ("matched" if e and p else "event_only" if e else "ledger_only")
        assert user == (e or p)[1] and value == (e and e[4]) and amount == (p and p[2])
        assert gap == ((p[4] - e[3]).total_seconds() if e and p else None)
    return pairs


def test_the_closest_pair_first(spark):
    r = random.Random(7)
    # Made-up times with many ties, on a few days around midnight.
    at = lambda: dt.datetime(2025, 3, 8) + dt.timedelta(hours=r.choice([1, 2, 3, 6, 12]) * r.randrange(30))
    events = [(i, r.choice([1, 1, 2, 3, None]), "payment_success", at(), r.choice([None, 19.0])) for i in range(150)]
    payments = [(1000 - i, r.choice([1, 1, 2, 4, None]), 49.0, r.choice(["success", "successful"]), at()) for i in range(150)]
    others = [(500, 1, "payment_failed", at(), None)], [(5000, 1, 1.0, "refunded", at())]
    found = charge_matching(spark.createDataFrame(events + others[0], schemas.CLEAN_EVENTS), spark.createDataFrame(payments + others[1], schemas.CLEAN_PAYMENTS))
    assert len(check(found, events, payments)) > 50


def test_the_exports(spark):
    folder = data_dir("sf0.01")
    events, payments = clean_events(read_raw(spark, folder, "app_events")), clean_payments(read_raw(spark, folder, "app_payments"))
    paid = [tuple(x) for x in events.where("event_type = 'payment_success'").collect()]
    charged = [tuple(x) for x in payments.where("payment_status in ('success', 'successful')").collect()]
    assert len(check(charge_matching(events, payments), paid, charged)) > 100


def test_nothing_to_match(spark):
    events, payments = spark.createDataFrame([], schemas.CLEAN_EVENTS), spark.createDataFrame([(1, None, 5.0, "success", dt.datetime(2025, 1, 1))], schemas.CLEAN_PAYMENTS)
    assert [tuple(x) for x in charge_matching(events, payments).collect()] == [(None, 1, None, "ledger_only", None, None, 5.0)]
