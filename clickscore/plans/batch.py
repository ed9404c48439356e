"""Batch intent scoring of the event history.

The same window aggregates and score the streaming Gold query uses, run over
the whole history at once: parse time and price, keep events whose product
has a vector, group by (window, session) and score each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.functions.events import clean_price, parse_event_time
from clickscore.operators import drift, experiments, sessions
from clickscore.operators.calibration import bucket_conversion as conversion
from clickscore.operators.enrich import NORM_LOOKUP_MAX_ROWS, attach_vectors, bounded_broadcast
from clickscore.operators.windows import score_windows
from clickscore.plans import inputs
from clickscore.sources.files import read_table


def score_history(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo",
                  window: str = "1 minute") -> DataFrame:
    """Gold rows for the event history with the given vectors, coefficients and window."""
    coeffs = inputs.coefficients(spark, tables_dir, version, profile)
    return score_windows(inputs.enriched_history(spark, tables_dir, version), coeffs, duration=window)


def batch_intent_scoring(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo") -> DataFrame:
    """One scored and routed row per one-minute window and session of the history."""
    return score_history(spark, tables_dir, version, profile, "1 minute")


def daily_intent_scoring(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo") -> DataFrame:
    """One scored and routed row per UTC day and session of the history."""
    return score_history(spark, tables_dir, version, profile, "1 day")


def bucket_conversion(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo") -> DataFrame:
    """Purchase rate of the daily (window, session) rows in each intent bucket."""
    events = inputs.history(spark, tables_dir).select(
        "event_type", "product_id", "user_session",
        parse_event_time("event_time").alias("timestamp"), clean_price("price").alias("price_val"),
    )
    coeffs = inputs.coefficients(spark, tables_dir, version, profile)
    return conversion(events, inputs.norm_lookup(spark, tables_dir, version), coeffs)


def drift_by_day(spark: SparkSession, tables_dir: str, version: str = "v1",
                 threshold: float = drift.DEFAULT_THRESHOLD) -> DataFrame:
    """How far each live day's session energy and cart value are from the training period."""
    norms = inputs.norm_lookup(spark, tables_dir, version)

    def features(events: DataFrame) -> DataFrame:
        return drift.daily_features(attach_vectors(sessions.clean_history(events), norms))

    return drift.drift_by_day(
        features(inputs.history(spark, tables_dir)), features(read_table(spark, tables_dir, "live_events")), threshold
    )


def intervention_ab_test(spark: SparkSession, tables_dir: str, versions: tuple[str, str] = ("v1", "v2"),
                         profile: str = "demo") -> DataFrame:
    """Interventions and conversion of sessions scored by either of two model versions."""
    sides = dict(zip(experiments.SIDES, versions))
    norms = [inputs.norm_lookup(spark, tables_dir, v).withColumn("side", F.lit(s)) for s, v in sides.items()]
    return experiments.compare_interventions(
        sessions.clean_history(inputs.history(spark, tables_dir)),
        bounded_broadcast(norms[0].unionByName(norms[1]), NORM_LOOKUP_MAX_ROWS),
        {s: inputs.coefficients(spark, tables_dir, v, profile) for s, v in sides.items()},
    )
