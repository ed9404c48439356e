"""The layered tables: Bronze (raw), Silver (enriched) and Gold (scored).

All three are Parquet folders addressed by path. Bronze and Silver are
written by Structured Streaming file sinks, so readers follow the sinks'
commit logs and never see a partial micro-batch. Gold is a change log
partitioned by ``batch_id`` and revision: a retried batch adds a revision that
readers take in place of the earlier one, so it cannot duplicate rows.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscore.schemas import GOLD_LOG_SCHEMA, GOLD_SCHEMA
from clickscore.sources.files import path_exists

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lakehouse:
    """Paths of one scoring deployment's tables and stream checkpoints."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/checkpoints/{layer}"


def bootstrap_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty typed table at ``path`` if nothing exists there yet.

    Returns True when the table was created. A reader can then start before
    the first data arrives.
    """
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


class GoldMissing(RuntimeError):
    """No Gold table exists at the given location."""


def _replaced_revisions(files: list[str]) -> list[tuple[int, int]]:
    """(batch_id, rev) of batches that a later revision replaced; only batches re-run after a failure have any."""
    found = {tuple(map(int, m.groups())) for f in files if (m := re.search(r"/batch_id=(\d+)/rev=(\d+)/", f))}
    latest = dict(sorted(found))
    return sorted((b, r) for b, r in found if r < latest[b])


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The rows of a table kept as ``batch_id=N/rev=M``, of each batch's latest revision only. ``schema`` includes ``batch_id``."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("rev", T.IntegerType())])).parquet(table_dir)
    for batch_id, rev in _replaced_revisions(rows.inputFiles()):
        rows = rows.where((F.col("batch_id") != batch_id) | (F.col("rev") != rev))
    return rows.select(*schema.fieldNames())


def read_gold(spark: SparkSession, gold_dir: str, with_batch_id: bool = False, on_missing: str = "empty") -> DataFrame:
    """Read every stored Gold row, keeping every version of a window's score.

    When no Gold exists, ``on_missing='empty'`` logs a message and returns an
    empty table with Gold's schema; ``on_missing='raise'`` raises ``GoldMissing``.
    """
    schema = GOLD_LOG_SCHEMA if with_batch_id else GOLD_SCHEMA
    if not path_exists(spark, gold_dir):
        message = f"Gold table not found at {gold_dir}; run the scoring job first"
        if on_missing == "raise":
            raise GoldMissing(message)
        log.warning(message)
        return spark.createDataFrame([], schema)
    return read_batches(spark, gold_dir, GOLD_LOG_SCHEMA).select(*schema.fieldNames())
