"""How well intent buckets track real purchases.

Scores every (window, session) of the event history as batch scoring does
and, in the same aggregation, notes whether the session bought anything in
that window (a 'purchase' row of any product). Comparing purchase rates across
buckets checks that the thresholds separate buyers from browsers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.functions.events import is_purchase
from clickscore.operators.enrich import attach_vectors
from clickscore.operators.sessions import cart_sum, energy_sum
from clickscore.operators.windows import add_scores
from clickscore.sources.models import Coefficients


def bucket_conversion(events: DataFrame, lookup: DataFrame, coeffs: Coefficients, duration: str = "1 day",
                      ts: str = "timestamp") -> DataFrame:
    """(intent_bucket, windows, purchasing, purchase_rate) over scored windows of ``events``.

    ``events`` carries event_type, price_val, product_id, user_session and a
    parsed time; ``lookup`` is (word, l1_norm). Windows without a scored event
    have no row, as in batch scoring.
    """
    joined = attach_vectors(events.where(F.col(ts).isNotNull()), lookup, how="left")
    matched = F.col("l1_norm").isNotNull()
    per_window = (
        joined.groupBy(F.window(ts, duration).alias("window"), "user_session")
        .agg(
            F.count(F.when(matched, F.lit(1))).alias("depth"),
            F.coalesce(cart_sum(matched), F.lit(0.0)).alias("cart_value"),
            energy_sum(matched).alias("weighted_energy"),
            F.max(F.when(is_purchase("event_type"), F.lit(1)).otherwise(F.lit(0))).alias("bought"),
        )
        .where(F.col("depth") > 0)
    )
    scored = add_scores(per_window, coeffs)
    return scored.groupBy("intent_bucket").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("bought").cast("long").alias("purchasing"),
        (F.sum("bought") / F.count(F.lit(1))).alias("purchase_rate"),
    )
