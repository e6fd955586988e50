"""How likely new users are to pay, learned from what earlier users did in their first days.

Everything a score rests on happened before the user's early days were over; whether the
user pays is looked up only after them.  So a score of a user who signed up a week ago
and one of last year's are computed alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.numeric import elapsed_seconds
from funnelkit.operators.cleaning import CLEAN_CTES_SQL, VALID_EVENT_TYPES

EARLY_SECONDS = 604_800
PAID = "payment_success"
SEGMENTS = ("country", "device", "traffic_source", "plan_type")
HASHED = 128
"""Places that the texts of all segments share in a feature vector, whatever their number."""


def early_behaviour(users: DataFrame, events: DataFrame, sessions: DataFrame, seconds: int = EARLY_SECONDS) -> DataFrame:
    """One row per user who didn't pay early: attributes, early activity and ``converted``, whether a payment came later.

    Early is what is dated before the signup plus ``seconds``.  A missing attribute or
    activity is a value of its own, never a reason to leave a user out.
    """
    known = users.where(F.col("user_id").isNotNull())
    signups = known.select("user_id", "signup_date")
    early = lambda time: elapsed_seconds("signup_date", time) < seconds

    def seen(kind: str) -> Column:
        return F.max((F.col("event_type") == kind) & F.col("early"))

    per_user = events.join(signups, "user_id").withColumn("early", early("event_time")).groupBy("user_id").agg(
        *[seen(kind).cast("double").alias(f"did_{kind}") for kind in VALID_EVENT_TYPES],
        F.count_if("early").cast("double").alias("events"),
        F.max((F.col("event_type") == PAID) & ~F.col("early")).alias("paid_later"))
    visits = sessions.join(signups, "user_id").where(early("session_start")).groupBy("user_id").agg(
        F.count("*").cast("double").alias("sessions"),
        F.sum("session_duration_sec").alias("seconds"), F.sum("pages_viewed").alias("pages"))
    rows = known.join(per_user, "user_id", "left").join(visits, "user_id", "left")
    amounts = ["events", "sessions", "seconds", "pages"]
    did = [f"did_{kind}" for kind in VALID_EVENT_TYPES if kind != PAID]
    return rows.where(F.coalesce(F.col(f"did_{PAID}"), F.lit(0.0)) == 0).select(
        "user_id", "signup_date", F.coalesce("paid_later", F.lit(False)).cast("int").alias("converted"),
        *[F.coalesce(c, F.lit("none")).alias(c) for c in SEGMENTS],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in did],
        *[F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0))).alias(c) for c in amounts])


def fit_conversion(rows: DataFrame) -> PipelineModel | None:
    """Learn ``converted`` by logistic regression, whose mean score is the mean outcome; None without two outcomes."""
    if rows.select("converted").distinct().count() < 2:
        return None
    numbers = [c for c, kind in rows.dtypes if kind == "double"]
    return Pipeline(stages=[
        FeatureHasher(inputCols=list(SEGMENTS), outputCol="segments", numFeatures=HASHED),
        VectorAssembler(inputCols=[*numbers, "segments"], outputCol="features"),
        LogisticRegression(labelCol="converted", regParam=0.001, maxIter=50),
    ]).fit(rows)


def score_conversion(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Each user's ``score``, the estimated chance to pay, beside what happened; 0.5 if nothing could be learned."""
    scored = rows.withColumn("score", F.lit(0.5)) if model is None else model.transform(rows).withColumn("score", vector_to_array("probability")[1])
    return scored.select("user_id", "score", "converted")


# Reference SQL (DuckDB) over the raw views, used by the tests: the users to score, how many
# types of events they had early, and whether they paid later.

EARLY_TYPES_SQL = CLEAN_CTES_SQL + """
, found AS (
  SELECT u.user_id, event_type, event_time < signup_date + INTERVAL 7 DAY AS early
  FROM clean_users u LEFT JOIN clean_events e USING (user_id)
  WHERE u.user_id IS NOT NULL AND signup_date >= '2025-05-01'
)
SELECT user_id, count(DISTINCT event_type) FILTER (early) AS types,
       coalesce(bool_or(event_type = 'payment_success' AND NOT early), false)::INTEGER AS converted
FROM found GROUP BY user_id
HAVING NOT coalesce(bool_or(event_type = 'payment_success' AND early), false)
"""
