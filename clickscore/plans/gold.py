"""Reports over Gold, the scored change log of the landing stream.

``gold_for_landing`` gives the Gold table the scoring stream writes when the
landing folder is processed as one micro-batch (one row per window and
session), computed in batch from the landing lines. ``audit_job`` reads a
stored Gold table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscore.operators import reports
from clickscore.plans.landing import score_landing


def gold_for_landing(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo") -> DataFrame:
    """Gold rows for the landing lines: one scored row per (window, session)."""
    return score_landing(spark, tables_dir, version, profile)


def action_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold without cart value, for the senders of actions."""
    return reports.action_feed(gold_for_landing(spark, tables_dir))


def bucket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(intent_bucket, count) over Gold."""
    return reports.bucket_distribution(gold_for_landing(spark, tables_dir))


def score_by_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(depth, avg_score) over Gold, rounded half up to four decimals."""
    return reports.score_by_depth(gold_for_landing(spark, tables_dir))


def high_intent_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The HIGH rows of Gold."""
    return reports.high_intent_filter(gold_for_landing(spark, tables_dir))


def top_leads(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k highest-scoring HIGH rows of Gold, ranked."""
    return reports.top_leads(gold_for_landing(spark, tables_dir), k)


def report_order(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The bucket and depth reports in display order, n rows each."""
    return reports.report_order(gold_for_landing(spark, tables_dir), n)


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the Gold scores, for threshold calibration."""
    return reports.score_quantiles(gold_for_landing(spark, tables_dir))
