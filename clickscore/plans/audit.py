"""The audit job: three reports over a stored Gold table.

Gold is read once; bucket counts, top leads and score by depth are all
derived from that one read. A missing Gold table stops the job with a message
and no rows instead of an error.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickscore.operators.reports import audit_reports
from clickscore.sources.files import path_exists
from clickscore.sources.lakehouse import read_gold

log = logging.getLogger(__name__)


def audit_job(spark: SparkSession, gold_dir: str, k: int = 5) -> DataFrame:
    """(report, rank, item, window_start, value) for the three audit reports."""
    if not path_exists(spark, gold_dir):
        log.warning("Gold table not found at %s; run the scoring job first", gold_dir)
        return audit_reports(read_gold(spark, gold_dir), k).limit(0)
    gold = read_gold(spark, gold_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return audit_reports(gold, k)
