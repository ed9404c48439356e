"""Live scoring of whole browsing sessions (activity windows) from Bronze.

A window per session key grows while events keep arriving less than ``gap``
apart. Its scored row is appended once the watermark passes its end (last
event + gap), so each window is written exactly once, final. State per open
window is the same three running values as the minute scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscore.operators.sessions import cart_sum, energy_sum
from clickscore.operators.windows import add_scores, closed_window, gold_rows, shortened
from clickscore.sources.lakehouse import Lakehouse
from clickscore.sources.models import Coefficients
from clickscore.streaming.layers import (
    DEFAULT_WATERMARK,
    enrich_stream,
    read_bronze_stream,
    start_with_state_partitions,
    with_trigger,
)

DEFAULT_GAP = "30 minutes"


def session_score_stream(raw: DataFrame, norm_lookup: DataFrame, coeffs: Coefficients, gap: str = DEFAULT_GAP,
                         watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Scored activity windows, emitted when closed (append mode)."""
    enriched = enrich_stream(raw, norm_lookup, watermark).where(F.col("timestamp").isNotNull())
    features = enriched.groupBy(F.session_window("timestamp", shortened(gap)).alias("window"), "user_session").agg(
        F.coalesce(cart_sum(), F.lit(0.0)).alias("cart_value"),
        F.count(F.lit(1)).alias("depth"),
        energy_sum().alias("weighted_energy"),
    )
    features = features.select(
        closed_window(),
        "user_session",
        "cart_value",
        "depth",
        "weighted_energy",
    )
    return gold_rows(add_scores(features, coeffs))


def start_session_scores(spark: SparkSession, lake: Lakehouse, norm_lookup: DataFrame, coeffs: Coefficients,
                         trigger: str | None = "available_now", gap: str = DEFAULT_GAP,
                         watermark: str = DEFAULT_WATERMARK, max_files_per_trigger: int | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Append closed, scored activity windows from Bronze to ``<lake>/gold_sessions``."""
    scored = session_score_stream(read_bronze_stream(spark, lake, max_files_per_trigger), norm_lookup, coeffs, gap, watermark)
    writer = scored.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", lake.checkpoint("gold_sessions")
    )
    path = f"{lake.root}/gold_sessions"
    return start_with_state_partitions(spark, lambda: with_trigger(writer, trigger).start(path), state_partitions)
