"""What became of each scored window: examples for learning the intent model from outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.functions.events import is_purchase
from clickscore.functions.scoring import intent_logit
from clickscore.operators.enrich import attach_vectors
from clickscore.operators.sessions import SESSION
from clickscore.operators.windows import DEFAULT_WINDOW, window_features
from clickscore.sources.models import Coefficients


def outcome_examples(clean: DataFrame, lookup: DataFrame, duration: str = DEFAULT_WINDOW) -> DataFrame:
    """(window, user_session, weighted_energy, cart_price_sum, label) per scored window.

    ``clean`` is ``sessions.clean_history``. label is 1 in sessions with a timed
    purchase. Windows that end after a session's first purchase are left out, so no purchase
    predicts itself; so are windows without a session.
    """
    named = clean.where(F.col(SESSION).isNotNull() & F.col("ts").isNotNull())
    windows = window_features(attach_vectors(named, lookup), "ts", duration)
    bought = named.where(is_purchase("event_type")).groupBy(SESSION).agg(F.min("ts").alias("_bought"))
    open_before = F.col("_bought").isNull() | (F.col("window.end") <= F.col("_bought"))
    return windows.join(bought, SESSION, "left").where(open_before).select(
        "window", SESSION, "weighted_energy", F.col("cart_value").alias("cart_price_sum"),
        F.col("_bought").isNotNull().cast("int").alias("label"),
    )


def log_loss(coeffs: Coefficients) -> Column:
    """Mean of ln(1 + e^x) - label * x over the examples, x being the logit; large logits stay finite."""
    x = intent_logit("cart_price_sum", "weighted_energy", coeffs.intercept, coeffs.cart_price_w, coeffs.energy_w)
    return F.avg(F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x))) - F.col("label") * x)
