"""A/B tests of interventions: sessions keep one side, sides are compared by how many buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscore.functions.events import is_purchase
from clickscore.functions.scoring import HIGH, MEDIUM
from clickscore.operators.sessions import SESSION, cart_sum, energy_sum, feature_row
from clickscore.operators.windows import add_scores
from clickscore.sources.models import Coefficients

SIDES = ("A", "B")


def assigned_side(session: str = SESSION) -> Column:
    """'A' or 'B' by the first hexadecimal digit of the key's MD5, so a session never changes sides."""
    return F.when(F.md5(F.col(session)).substr(1, 1) <= F.lit("7"), F.lit("A")).otherwise(F.lit("B"))


def compare_interventions(clean: DataFrame, norms: DataFrame, models: dict[str, Coefficients]) -> DataFrame:
    """One row per side that has sessions: interventions, buyers, conversion rate and the two-proportion z score.

    ``clean`` is ``sessions.clean_history``; ``norms`` has (word, side, l1_norm), so each
    session is scored with its own side's vectors, and ``models`` has each side's
    coefficients. Sessions take part if they have a key and an event that is known not to be
    a purchase. z_score is positive if B converts better, and null if undefined.
    """
    named = clean.where(F.col(SESSION).isNotNull()).withColumn("side", assigned_side())
    events = named.join(norms, (named["product_id"] == norms["word"]) & (named["side"] == norms["side"]), "left").drop(
        norms["side"]
    )
    # Rows without a time form a group of their own that is never scored, but may enrol a session or hold its purchase.
    scored_row = F.col("l1_norm").isNotNull() & F.col("ts").isNotNull()
    windows = events.groupBy("side", SESSION, F.date_trunc("minute", "ts").alias("_minute")).agg(
        F.coalesce(cart_sum(scored_row), F.lit(0.0)).alias("cart_value"), energy_sum(scored_row).alias("weighted_energy"),
        F.max(feature_row()).alias("_enrolled"), F.max(is_purchase()).alias("_bought"),
    )

    def of_side(name: str) -> Column:
        a, b = (F.lit(getattr(models[s], name)) for s in SIDES)
        return F.when(F.col("side") == F.lit("A"), a).otherwise(b)

    own = Coefficients("", of_side("energy_w"), of_side("cart_price_w"), of_side("intercept"))
    bucket = F.when(F.col("weighted_energy").isNotNull(), F.col("intent_bucket"))
    sessions = add_scores(windows, own).groupBy("side", SESSION).agg(
        F.max("_enrolled").alias("_enrolled"), F.max("_bought").alias("_bought"),
        F.coalesce(F.max(bucket == F.lit(HIGH)), F.lit(False)).alias("_high"),
        F.coalesce(F.max(bucket == F.lit(MEDIUM)), F.lit(False)).alias("_medium"),
    ).where("_enrolled")
    counts = {
        "sessions": F.lit(True), "discounted": F.col("_high"), "emailed": F.col("_medium") & ~F.col("_high"),
        "buyers": F.col("_bought"),
    }
    both = sessions.agg(*[F.struct(*[
        F.count_if((F.col("side") == F.lit(side)) & met).alias(name) for name, met in counts.items()
    ]).alias(side) for side in SIDES])
    rows = F.array(*[F.struct(F.lit(s).alias("strategy"), f"{s}.*", _z_score().alias("z_score")) for s in SIDES])
    return both.select(F.inline(rows)).where("sessions > 0").select(
        "strategy", *counts, (F.col("buyers") / F.col("sessions")).alias("conversion_rate"), "z_score"
    )


def _z_score() -> Column:
    """Two-proportion z of the conversion rates; null without sessions on both sides, or if all or none buy."""
    n_a, n_b, buy_a, buy_b = (F.col(c) for c in ("A.sessions", "B.sessions", "A.buyers", "B.buyers"))
    r = F.try_divide(buy_a + buy_b, n_a + n_b)
    error = F.sqrt(r * (1 - r) * (F.try_divide(F.lit(1), n_a) + F.try_divide(F.lit(1), n_b)))
    return F.try_divide(F.try_divide(buy_b, n_b) - F.try_divide(buy_a, n_a), error)
