"""The scoring job: landing files -> Bronze -> Silver and Gold.

``run_scoring_job`` drains what has landed (``available_now``), layer by
layer: Bronze first, then Silver and Gold from Bronze's commits. Running it
again later resumes every layer from its checkpoint. ``start_scoring_job``
keeps all three queries running on a processing-time trigger for live
scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscore.operators.enrich import NORM_LOOKUP_MAX_ROWS, VECTOR_LOOKUP_MAX_ROWS, bounded_broadcast
from clickscore.operators.windows import DEFAULT_WINDOW
from clickscore.sources.lakehouse import Lakehouse
from clickscore.sources.models import Coefficients, effective_coefficients, read_coefficients
from clickscore.sources.vectors import energy_lookup, load_vectors, version_vectors
from clickscore.streaming.layers import (
    DEFAULT_WATERMARK,
    drain_bronze,
    raise_if_failed,
    start_bronze,
    start_gold,
    start_silver,
    wait_for_commit_log,
)


@dataclass(frozen=True)
class ScoringModel:
    """A matching pair: one version's vectors and its effective coefficients."""

    vectors: DataFrame  # (word, prod_vec)
    coefficients: Coefficients

    @classmethod
    def from_tables(cls, vectors: DataFrame, coeffs: DataFrame, version: str = "v1",
                    profile: str = "demo") -> "ScoringModel":
        """Loads one version; refuses (ModelNotReady) when its coefficients are incomplete."""
        coefficients = effective_coefficients(coeffs, version, profile)
        return cls(version_vectors(vectors, version), coefficients)

    @classmethod
    def from_store(cls, spark: SparkSession, store_dir: str, version: str, profile: str = "trained") -> "ScoringModel":
        """Loads a version published to a model store (vectors and coefficients together)."""
        coeffs = read_coefficients(spark, store_dir, version)
        vectors = load_vectors(spark, store_dir, version).withColumn("version", F.lit(version))
        return cls.from_tables(vectors, coeffs, version, profile)


# A live job bounds each micro-batch so a backlog of landed files is worked
# off in steps instead of one oversized batch.
LIVE_MAX_FILES_PER_TRIGGER = 1000


def model_lookups(model: ScoringModel) -> tuple[DataFrame, DataFrame]:
    """The Silver and Gold lookups, cached: every micro-batch joins them again.

    Both pass a row-count bound before they are broadcast, so the cache is
    small; otherwise they stay shuffle joins.
    """
    vectors = model.vectors.persist(StorageLevel.MEMORY_AND_DISK)
    norms = energy_lookup(vectors).persist(StorageLevel.MEMORY_AND_DISK)
    return bounded_broadcast(vectors, VECTOR_LOOKUP_MAX_ROWS), bounded_broadcast(norms, NORM_LOOKUP_MAX_ROWS)


def run_scoring_job(spark: SparkSession, landing_dir: str, lakehouse_root: str, model: ScoringModel,
                    window: str = DEFAULT_WINDOW, watermark: str = DEFAULT_WATERMARK,
                    max_files_per_trigger: int | None = None, with_silver: bool = True,
                    state_partitions: int | None = None) -> Lakehouse:
    """Process every file landed so far through Bronze, Silver and Gold, then stop.

    With ``max_files_per_trigger=1`` each landing file becomes its own
    micro-batch in every layer; without it, all new files form one batch.
    ``state_partitions`` sets Gold's state partitions at its first start.
    """
    lake = Lakehouse(lakehouse_root.rstrip("/"))
    silver_side, gold_side = model_lookups(model)
    drain_bronze(spark, landing_dir, lake, max_files_per_trigger)
    wait_for_commit_log(spark, lake.bronze)
    queries = []
    if with_silver:
        queries.append(start_silver(spark, lake, silver_side, "available_now", watermark, max_files_per_trigger))
    queries.append(
        start_gold(spark, lake, gold_side, model.coefficients, "available_now", window, watermark,
                   max_files_per_trigger, state_partitions)
    )
    for q in queries:
        q.awaitTermination()
        raise_if_failed(q)
    return lake


def start_scoring_job(spark: SparkSession, landing_dir: str, lakehouse_root: str, model: ScoringModel,
                      trigger: str = "2 seconds", window: str = DEFAULT_WINDOW,
                      watermark: str = DEFAULT_WATERMARK,
                      max_files_per_trigger: int = LIVE_MAX_FILES_PER_TRIGGER,
                      state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start the three layers continuously; returns the running queries (Bronze first)."""
    lake = Lakehouse(lakehouse_root.rstrip("/"))
    silver_side, gold_side = model_lookups(model)
    bronze = start_bronze(spark, landing_dir, lake, trigger, max_files_per_trigger)
    wait_for_commit_log(spark, lake.bronze)
    silver = start_silver(spark, lake, silver_side, trigger, watermark)
    gold = start_gold(spark, lake, gold_side, model.coefficients, trigger, window, watermark,
                      state_partitions=state_partitions)
    return [bronze, silver, gold]
