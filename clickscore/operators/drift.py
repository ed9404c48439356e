"""Drift of session behaviour: each live day against the training period.

Distributions are compared by their largest distance (the two-sample
Kolmogorov-Smirnov statistic). Sessions are reduced to counts per distinct value,
and shares come from running sums over range partitions, so no task sorts a
whole day or the whole training period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.operators.ordered import ordered_scan
from clickscore.operators.sessions import SESSION, cart_sum, energy_sum, exclude_purchases

FEATURES = ("weighted_energy", "cart_price_sum")
DEFAULT_THRESHOLD = 0.1


def daily_features(enriched: DataFrame) -> DataFrame:
    """(day, feature, value) for every UTC day and session: sessions are cut at midnight.

    ``enriched`` has event_type, user_session, ts, price_val and l1_norm. Purchases
    and rows without a time or a session are left out.
    """
    timed = exclude_purchases(enriched).where(F.col("ts").isNotNull() & F.col(SESSION).isNotNull())
    features = timed.groupBy(F.to_date("ts").alias("day"), SESSION).agg(
        F.round(energy_sum(), 4).alias("weighted_energy"), F.round(cart_sum(), 4).alias("cart_price_sum")
    )
    pairs = ", ".join(f"'{name}', {name}" for name in FEATURES)
    return features.select("day", F.expr(f"stack({len(FEATURES)}, {pairs}) as (feature, value)"))


def _running(df: DataFrame, groups: list[str], count: str, total: str) -> DataFrame:
    """Adds ``total``: the sum of ``count`` over the rows of the group at or below each row's value."""
    scanned = ordered_scan(df, [*groups, "value"], sum_col=count, running_sum_col="_sum")
    before = scanned.groupBy(*groups).agg(F.min(F.col("_sum") - F.col(count)).alias("_before"))
    return scanned.join(F.broadcast(before), groups).withColumn(total, F.col("_sum") - F.col("_before")).drop(
        "_sum", "_before", "_idx"
    )


def drift_by_day(training: DataFrame, live: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per live day and feature, both inputs being ``daily_features``.

    ``distance`` is the largest difference, over all values x, between the
    share of the day's sessions at or below x and that of the training sessions;
    ``drift`` is true beyond ``threshold``. Without training sessions
    both are null. ``spread`` is the sample standard deviation, null for a single session.
    """
    stats = [F.count(F.lit(1)).alias("sessions"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("spread")]
    days = live.groupBy("day", "feature").agg(*stats)
    whole = training.groupBy("feature").agg(*[s.alias(n) for s, n in zip(stats, ("_all", "training_mean", "training_spread"))])
    known = training.select(F.lit(None).cast("date").alias("day"), "feature", "value")
    per_day = known.unionByName(live).groupBy("feature", "value", "day").agg(F.count(F.lit(1)).alias("_n"))
    # One row per distinct value; its list has at most one item per live day.
    per_value = per_day.groupBy("feature", "value").agg(
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("_n"))), F.lit(0)).alias("_trained"),
        F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "_n"))).alias("_days"),
    )
    trained = _running(per_value, ["feature"], "_trained", "_trained_to")
    points = trained.select("feature", "value", "_trained", "_trained_to", F.inline("_days"))
    placed = _running(points, ["day", "feature"], "_n", "_to")
    # A day's share only rises at its own values, so the largest difference lies at one of them or just below it.
    sizes = days.join(whole, "feature", "left")
    compared = placed.join(F.broadcast(sizes.select("day", "feature", "sessions", "_all")), ["day", "feature"])
    at = F.abs(F.col("_to") / F.col("sessions") - F.col("_trained_to") / F.col("_all"))
    below = F.abs(
        (F.col("_to") - F.col("_n")) / F.col("sessions") - (F.col("_trained_to") - F.col("_trained")) / F.col("_all")
    )
    furthest = compared.groupBy("day", "feature").agg(F.max(F.greatest(at, below)).alias("distance"))
    return sizes.join(furthest, ["day", "feature"]).select(
        "day", "feature", "sessions", "mean", "spread", "training_mean", "training_spread", "distance",
        (F.col("distance") > F.lit(threshold)).alias("drift"),
    )
