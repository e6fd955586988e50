"""Learn from earlier signups how the first days lead to payment, and score later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.scoring import early_behaviour, fit_conversion, score_conversion
from funnelkit.plans.cleaned import CleanTables
from funnelkit.sources.tables import written

LEARN_BEFORE = "2025-05-01 00:00:00"


def conversion_scoring_job(spark: SparkSession, data_dir: str, learn_before: str = LEARN_BEFORE) -> DataFrame:
    """Score every user of ``data_dir`` who signed up at ``learn_before`` or later with what those before them teach."""
    t = CleanTables(spark, data_dir)
    rows = written(early_behaviour(t.users, t.events, t.sessions), "early-behaviour")
    earlier = F.col("signup_date") < F.lit(learn_before).cast("timestamp_ntz")
    return score_conversion(rows.where(~earlier), fit_conversion(rows.where(earlier)))
