"""Paying-user cohorts and conversion flags.

Two populations count as paid and they differ on real data: *event-paid* users
have a ``payment_success`` event in the clean event log; *ledger-paid* users
have a successful row in the clean payment ledger.  A cohort is a one-column
DataFrame of distinct non-NULL user ids; it is joined, never collected, so it
may be as large as the user base.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.cleaning import CLEAN_CTES_SQL

# Ledger statuses that mean the payment went through (both spellings occur).
SUCCESS_STATUSES = ("success", "successful")


def paid_users(df: DataFrame, predicate) -> DataFrame:
    """Distinct non-NULL ``user_id`` of rows satisfying ``predicate``."""
    return df.where(predicate & F.col("user_id").isNotNull()).select("user_id").distinct()


def paid_users_events(events: DataFrame, paid_type: str = "payment_success") -> DataFrame:
    """Event-paid cohort: users with a ``payment_success`` event (absent users included)."""
    return paid_users(events, F.col("event_type") == paid_type)


def paid_users_ledger(payments: DataFrame, statuses: Sequence[str] = SUCCESS_STATUSES) -> DataFrame:
    """Ledger-paid cohort: users with a successful payment, whatever the amount."""
    return paid_users(payments, F.col("payment_status").isin(list(statuses)))


def flag_converted(users: DataFrame, cohort: DataFrame, name: str = "converted") -> DataFrame:
    """Add an INT 0/1 column telling whether the row's user is in ``cohort``.

    A left join to the distinct cohort keeps every user row exactly once; a
    NULL id never matches and gets 0.
    """
    marks = cohort.select("user_id", F.lit(1).alias(name))
    return users.join(marks, "user_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def converted_flags(users: DataFrame, paid_events: DataFrame, paid_ledger: DataFrame) -> DataFrame:
    """Every clean user with ``converted_event`` and ``converted_ledger`` flags."""
    flagged = flag_converted(users.select("user_id"), paid_events, "converted_event")
    return flag_converted(flagged, paid_ledger, "converted_ledger").select(
        "user_id", "converted_event", "converted_ledger")


# Reference SQL (DuckDB) over the raw views, used by the tests.

PAID_USERS_EVENTS_SQL = CLEAN_CTES_SQL + "SELECT user_id FROM paid_users_events"

PAID_USERS_LEDGER_SQL = CLEAN_CTES_SQL + "SELECT user_id FROM paid_users_ledger"

CONVERTED_FLAGS_SQL = CLEAN_CTES_SQL + """
SELECT u.user_id,
       (CASE WHEN e.user_id IS NOT NULL THEN 1 ELSE 0 END)::INTEGER AS converted_event,
       (CASE WHEN l.user_id IS NOT NULL THEN 1 ELSE 0 END)::INTEGER AS converted_ledger
FROM clean_users u
LEFT JOIN paid_users_events e ON u.user_id = e.user_id
LEFT JOIN paid_users_ledger l ON u.user_id = l.user_id
"""
