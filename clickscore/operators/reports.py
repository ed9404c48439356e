"""Reports over Gold: bucket shares, top leads, score by depth, score quantiles.

Each report aggregates with partial aggregation or a bounded top-k, so only
small results leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickscore.functions.scoring import HIGH

SCORE_QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def high_intent_filter(gold: DataFrame) -> DataFrame:
    """HIGH rows with window, session, depth, score and action."""
    return gold.where(F.col("intent_bucket") == F.lit(HIGH)).select(
        "window", "user_session", "depth", "intent_score", "next_best_action"
    )


def action_feed(gold: DataFrame) -> DataFrame:
    """The feed for action senders: Gold without cart value; values unchanged."""
    return gold.select("window", "user_session", "depth", "intent_score", "intent_bucket", "next_best_action")


def bucket_distribution(gold: DataFrame) -> DataFrame:
    """(intent_bucket, count) for buckets that occur."""
    return gold.groupBy("intent_bucket").agg(F.count(F.lit(1)).alias("count"))


def score_by_depth(gold: DataFrame) -> DataFrame:
    """(depth, avg_score): mean score per depth, rounded half up to 4 decimals, exactly.

    Scores carry 4 decimals, so they are summed as integers u = score × 10⁴
    and the mean is floor((2·Σu + n) / (2·n)) / 10⁴, free of floating-point
    ties.
    """
    units = F.round(F.col("intent_score") * F.lit(10000)).cast("long")
    agg = gold.groupBy("depth").agg(F.sum(units).alias("_u"), F.count(F.lit(1)).alias("_n"))
    return agg.select(
        "depth",
        (F.expr("(2 * _u + _n) div (2 * _n)").cast("double") / F.lit(10000.0)).alias("avg_score"),
    )


def lead_order():
    """Total order of leads: score descending, session (null first), window start."""
    return [F.col("intent_score").desc(), F.col("user_session").asc_nulls_first(), F.col("window.start").asc()]


def top_leads(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring HIGH rows with their rank (1..k).

    The limit is the feature of this report; Spark plans it as a per-partition
    top-k merged once, so only k rows per task move.
    """
    top = high_intent_filter(gold).orderBy(*lead_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*lead_order())).cast("int"))
    return ranked.select("rank", "window", "user_session", "depth", "intent_score", "next_best_action")


def _position(order) -> "F.Column":
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def report_order(gold: DataFrame, n: int = 20) -> DataFrame:
    """The display order of the audit: buckets by count desc, depths ascending; first ``n`` each.

    Returns (report, position, item, value). Both inputs are small aggregates
    (one row per bucket, one per depth), so ranking them in one task is bounded.
    """
    buckets = bucket_distribution(gold)
    border = [F.col("count").desc(), F.col("intent_bucket").asc()]
    b = buckets.select(
        F.lit("buckets").alias("report"),
        _position(border).alias("position"),
        F.col("intent_bucket").alias("item"),
        F.col("count").cast("double").alias("value"),
    ).where(F.col("position") <= F.lit(n))
    depths = score_by_depth(gold)
    d = depths.select(
        F.lit("depths").alias("report"),
        _position([F.col("depth").asc()]).alias("position"),
        F.col("depth").cast("string").alias("item"),
        F.col("avg_score").alias("value"),
    ).where(F.col("position") <= F.lit(n))
    return b.unionByName(d)


def audit_reports(gold: DataFrame, k: int = 5) -> DataFrame:
    """The three audit reports in one table: (report, rank, item, window_start, value).

    'bucket_distribution' ranks buckets by count (then name), 'top_leads' the
    k best HIGH rows, 'score_by_depth' depths ascending.
    """
    buckets = bucket_distribution(gold).select(
        F.lit("bucket_distribution").alias("report"),
        _position([F.col("count").desc(), F.col("intent_bucket").asc()]).alias("rank"),
        F.col("intent_bucket").alias("item"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.col("count").cast("double").alias("value"),
    )
    leads = top_leads(gold, k).select(
        F.lit("top_leads").alias("report"),
        F.col("rank"),
        F.col("user_session").alias("item"),
        F.col("window.start").alias("window_start"),
        F.col("intent_score").alias("value"),
    )
    depths = score_by_depth(gold).select(
        F.lit("score_by_depth").alias("report"),
        _position([F.col("depth").asc()]).alias("rank"),
        F.col("depth").cast("string").alias("item"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.col("avg_score").alias("value"),
    )
    return buckets.unionByName(leads).unionByName(depths)


def score_quantiles(gold: DataFrame, quantiles=SCORE_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """(q, intent_score): approximate quantiles, rank error about n / ``accuracy``.

    One mergeable sketch per task is combined once, so the cost is a single
    pass with no shuffle of rows.
    """
    qs = [float(q) for q in quantiles]
    sketch = gold.agg(F.percentile_approx("intent_score", qs, accuracy).alias("_v"))
    return sketch.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("intent_score")))
    ).select(F.col("q").cast("double"), F.col("intent_score").cast("double"))


def latest_versions(log: DataFrame) -> DataFrame:
    """The highest-batch row of every (window, session) in a Gold change log."""
    cols = [c for c in log.columns if c not in ("window", "user_session")]
    latest = log.groupBy("window", "user_session").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id")).alias("_latest")
    )
    return latest.select("window", "user_session", *[F.col(f"_latest.{c}").alias(c) for c in cols])
