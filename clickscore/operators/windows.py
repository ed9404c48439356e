"""Event-time window aggregates and the per-window intent score.

Scoring keeps three running values per (window, session) – depth, cart value
and weighted energy – instead of a list of every event's vector, so a window's
state (in batch: its partial aggregate) has a fixed size however many events
it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.functions.events import action_weight
from clickscore.functions.scoring import (
    DEFAULT_HIGH,
    DEFAULT_MEDIUM,
    intent_bucket,
    intent_logit,
    intent_score,
    next_best_action,
)
from clickscore.operators.ordered import positions_within
from clickscore.operators.sessions import cart_sum, energy_sum
from clickscore.schemas import GOLD_FIELDS
from clickscore.sources.models import Coefficients

SESSION = "user_session"
DEFAULT_WINDOW = "1 minute"
# Largest number of (vec, weight) pairs one window_interactions row holds.
INTERACTIONS_PER_ROW = 10_000


def assign_window(events: DataFrame, ts: str = "timestamp", duration: str = DEFAULT_WINDOW) -> DataFrame:
    """Adds the half-open, epoch-aligned ``window`` of each event; null times are dropped."""
    return events.where(F.col(ts).isNotNull()).withColumn("window", F.window(ts, duration))


def window_features(enriched: DataFrame, ts: str = "timestamp", duration: str = DEFAULT_WINDOW, *also_by: str) -> DataFrame:
    """(window, user_session, cart_value, depth, weighted_energy) per window and session, and by the columns ``also_by``.

    ``enriched`` needs event_type, price_val and l1_norm. Null times are left
    out; the null session is one group.
    """
    return (
        enriched.where(F.col(ts).isNotNull())
        .groupBy(F.window(ts, duration).alias("window"), SESSION, *also_by)
        .agg(
            F.coalesce(cart_sum(), F.lit(0.0)).alias("cart_value"),
            F.count(F.lit(1)).alias("depth"),
            energy_sum().alias("weighted_energy"),
        )
    )


def window_interactions(enriched: DataFrame, ts: str = "timestamp", duration: str = DEFAULT_WINDOW,
                        order_cols: tuple[str, ...] = ("file_name", "line_no"),
                        per_row: int = INTERACTIONS_PER_ROW) -> DataFrame:
    """(window, user_session, part, interactions): every event's (vec, weight) pair.

    A group's events, ordered by time and ``order_cols``, are cut into parts of
    at most ``per_row`` pairs (part 0, 1, ...), so one very busy session cannot
    put an unbounded list into a single row. Each list is a multiset, sorted
    so that equal groups give equal rows.
    """
    timed = enriched.where(F.col(ts).isNotNull()).withColumn("window", F.window(ts, duration))
    order = [c for c in order_cols if c in timed.columns]
    placed = positions_within(timed, ["window", SESSION], ts, order)
    parts = placed.withColumn("part", (F.col("_pos") / F.lit(per_row)).cast("int"))
    return parts.groupBy("window", SESSION, "part").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("prod_vec").alias("vec"), action_weight("event_type").alias("weight")))
        ).alias("interactions")
    )


def fold_interactions(interactions: str = "interactions"):
    """Σ weight × L1 norm over a list of (vec, weight) structs."""
    return F.aggregate(
        F.col(interactions),
        F.lit(0.0).cast("double"),
        lambda acc, item: acc
        + F.aggregate(item["vec"], F.lit(0.0).cast("double"), lambda a, x: a + F.abs(x)) * item["weight"],
    )


def add_scores(features: DataFrame, coeffs: Coefficients, high: float = DEFAULT_HIGH,
               medium: float = DEFAULT_MEDIUM) -> DataFrame:
    """Adds raw_logit, intent_score, intent_bucket and next_best_action."""
    logit = intent_logit("cart_value", "weighted_energy", coeffs.intercept, coeffs.cart_price_w, coeffs.energy_w)
    return (
        features.withColumn("raw_logit", logit)
        .withColumn("intent_score", intent_score("raw_logit"))
        .withColumn("intent_bucket", intent_bucket("intent_score", high, medium))
        .withColumn("next_best_action", next_best_action("intent_bucket"))
    )


def gold_rows(scored: DataFrame) -> DataFrame:
    """The Gold columns of scored windows (working columns dropped)."""
    return scored.select(*GOLD_FIELDS)


def score_windows(enriched: DataFrame, coeffs: Coefficients, ts: str = "timestamp",
                  duration: str = DEFAULT_WINDOW, high: float = DEFAULT_HIGH,
                  medium: float = DEFAULT_MEDIUM) -> DataFrame:
    """Gold rows: one scored row per (window, session) of enriched events."""
    return gold_rows(add_scores(window_features(enriched, ts, duration), coeffs, high, medium))


def shortened(gap: str) -> str:
    """A microsecond less than ``gap``: session windows merge events exactly a gap apart, which should part."""
    return f"{gap} -1 microseconds"


def closed_window() -> Column:
    """The session window, ending a full gap after its last event."""
    end = F.col("window.end") + F.expr("INTERVAL '0.000001' SECOND")
    return F.struct(F.col("window.start").alias("start"), end.alias("end")).alias("window")


def score_session_windows(enriched: DataFrame, coeffs: Coefficients, ts: str = "timestamp",
                          gap: str = "30 minutes", high: float = DEFAULT_HIGH,
                          medium: float = DEFAULT_MEDIUM) -> DataFrame:
    """Gold rows over activity sessions: a window closes after ``gap`` without events.

    A window starts at its first event and ends at its last event plus
    ``gap``. Rows are first reduced to one per (session, instant) — windows
    depend only on the distinct instants — so sessionising a very busy key
    sorts at most one row per instant.
    """
    points = (
        enriched.where(F.col(ts).isNotNull())
        .groupBy(SESSION, F.col(ts).alias("_at"))
        .agg(
            F.coalesce(cart_sum(), F.lit(0.0)).alias("_cart"),
            F.count(F.lit(1)).alias("_depth"),
            energy_sum().alias("_energy"),
        )
    )
    features = points.groupBy(F.session_window("_at", shortened(gap)).alias("window"), SESSION).agg(
        F.sum("_cart").alias("cart_value"),
        F.sum("_depth").alias("depth"),
        F.sum("_energy").alias("weighted_energy"),
    )
    features = features.select(
        closed_window(),
        SESSION,
        "cart_value",
        "depth",
        "weighted_energy",
    )
    return gold_rows(add_scores(features, coeffs, high, medium))
