"""Queries over the raw landing lines: parsing, enrichment, window scoring, quality.

The landing lines table holds every line of the landing folder with its file
and line number. Parsing it with the stream's JSON parser and scoring it in
one batch gives what the scoring stream writes when the whole folder is one
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscore.functions.events import parse_event_time
from clickscore.functions.scoring import intent_bucket as bucket_of
from clickscore.functions.scoring import intent_score as score_of
from clickscore.functions.scoring import next_best_action as action_of
from clickscore.operators import quality, windows
from clickscore.operators.enrich import VECTOR_LOOKUP_MAX_ROWS, bounded_broadcast
from clickscore.plans import inputs
from clickscore.session import work_dir
from clickscore.sources.files import table_path
from clickscore.streaming.enrich import enrich_lines, read_lines_stream


def landing_json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, line_no, five text fields) for every landing line."""
    return inputs.parsed_lines(spark, tables_dir)


def landing_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, malformed, float-written product ids, text prices."""
    return quality.landing_type_drift(inputs.landing_lines(spark, tables_dir))


def dropped_event_accounting(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(reason, lines): every landing line under the first reason it missed Gold, or 'scored'."""
    return quality.dropped_event_accounting(
        inputs.landing_lines(spark, tables_dir), inputs.vectors(spark, tables_dir, version).select("word")
    )


def late_data_watermark(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """Landing lines the ten-minute watermark keeps out of Gold with one file per micro-batch."""
    return quality.late_lines(
        inputs.landing_lines(spark, tables_dir), inputs.vectors(spark, tables_dir, version).select("word")
    )


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, line_no, user_session, window) for lines with a parsed time."""
    parsed = inputs.parsed_lines(spark, tables_dir).withColumn("ts", parse_event_time("event_time"))
    return windows.assign_window(parsed, "ts").select("file_name", "line_no", "user_session", "window")


def window_interactions(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(window, user_session, interactions): the (vec, weight) pair of every enriched event."""
    return windows.window_interactions(inputs.enriched_lines(spark, tables_dir, version, with_vectors=True))


def _features(spark: SparkSession, tables_dir: str, version: str) -> DataFrame:
    return windows.window_features(inputs.enriched_lines(spark, tables_dir, version))


def window_cart_value(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(window, user_session, cart_value) per one-minute window and session."""
    return _features(spark, tables_dir, version).select("window", "user_session", "cart_value")


def window_depth(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(window, user_session, depth): matched events per window and session."""
    return _features(spark, tables_dir, version).select("window", "user_session", "depth")


def window_energy(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(window, user_session, weighted_energy) per window and session."""
    return _features(spark, tables_dir, version).select("window", "user_session", "weighted_energy")


def _scored(spark: SparkSession, tables_dir: str, version: str, profile: str) -> DataFrame:
    coeffs = inputs.coefficients(spark, tables_dir, version, profile)
    return windows.add_scores(_features(spark, tables_dir, version), coeffs)


def intent_logit(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo") -> DataFrame:
    """(window, user_session, cart_value, weighted_energy, raw_logit)."""
    return _scored(spark, tables_dir, version, profile).select(
        "window", "user_session", "cart_value", "weighted_energy", "raw_logit"
    )


def intent_score(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo") -> DataFrame:
    """(window, user_session, raw_logit, intent_score)."""
    scored = _scored(spark, tables_dir, version, profile)
    return scored.select("window", "user_session", "raw_logit", score_of("raw_logit").alias("intent_score"))


def intent_bucket(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo") -> DataFrame:
    """(window, user_session, intent_score, intent_bucket)."""
    scored = _scored(spark, tables_dir, version, profile)
    return scored.select("window", "user_session", "intent_score", bucket_of("intent_score").alias("intent_bucket"))


def next_best_action(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo") -> DataFrame:
    """(window, user_session, intent_bucket, next_best_action)."""
    scored = _scored(spark, tables_dir, version, profile)
    return scored.select(
        "window", "user_session", "intent_bucket", action_of("intent_bucket").alias("next_best_action")
    )


def score_landing(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo",
                  window: str = "1 minute") -> DataFrame:
    """Gold for the landing lines as one micro-batch: one scored row per (window, session)."""
    coeffs = inputs.coefficients(spark, tables_dir, version, profile)
    return windows.score_windows(inputs.enriched_lines(spark, tables_dir, version), coeffs, duration=window)


def session_window_scoring(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo",
                           gap: str = "30 minutes") -> DataFrame:
    """Gold over activity sessions (a window closes after ``gap`` without events)."""
    coeffs = inputs.coefficients(spark, tables_dir, version, profile)
    return windows.score_session_windows(inputs.enriched_lines(spark, tables_dir, version), coeffs, gap=gap)



def stream_enrich(spark: SparkSession, tables_dir: str, version: str = "v1", out_dir: str | None = None) -> DataFrame:
    """Stream the landing lines table through the vector join and read the result back.

    Runs until the lines present now are processed (available-now trigger),
    writing to ``out_dir`` (default a fresh folder under the checkpoint root).
    """
    out = out_dir or work_dir(spark, "stream-enrich")
    lookup = bounded_broadcast(inputs.vectors(spark, tables_dir, version), VECTOR_LOOKUP_MAX_ROWS)
    stream = enrich_lines(read_lines_stream(spark, table_path(tables_dir, "landing_lines")), lookup)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{out}/rows")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/rows")


def watermark_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of landing lines that land later than each candidate watermark delay."""
    return quality.watermark_coverage(inputs.landing_lines(spark, tables_dir))
