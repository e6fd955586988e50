"""The four clean tables derived from the raw exports in one data folder.

``CleanTables`` builds each cleaner's lazy plan once and hands the same
DataFrame to every report that needs it, so a report that uses, say, the clean
events twice shares one plan (and Spark reuses its exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import cleaning, cohorts
from funnelkit.sources.tables import read_clean, read_raw


class CleanTables:
    """Lazy raw and clean tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str, already_clean: bool = False):
        self.spark = spark
        self.folder = folder
        self.already_clean = already_clean

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def _clean(self, name: str, raw_name: str, cleaner) -> DataFrame:
        if self.already_clean:
            return read_clean(self.spark, self.folder, name)
        return cleaner(self.raw(raw_name))

    @cached_property
    def users(self) -> DataFrame:
        return self._clean("users", "app_users", cleaning.clean_users)

    @cached_property
    def events(self) -> DataFrame:
        return self._clean("events", "app_events", cleaning.clean_events)

    @cached_property
    def sessions(self) -> DataFrame:
        return self._clean("sessions", "app_sessions", cleaning.clean_sessions)

    @cached_property
    def payments(self) -> DataFrame:
        return self._clean("payments", "app_payments", cleaning.clean_payments)

    @cached_property
    def paid_events(self) -> DataFrame:
        return cohorts.paid_users_events(self.events)

    @cached_property
    def paid_ledger(self) -> DataFrame:
        return cohorts.paid_users_ledger(self.payments)
