"""A Gold change log with one version per landing file, from micro-batches of many files.

The log is the one that a stream writes when it takes one landing file at a time:
file N (from 0, oldest first) adds a row for every window and session that it
changes, with their totals so far. Here a micro-batch takes every file that
waits, so a backlog of thousands of files costs a few Spark jobs instead of
some for each file.

Each file has its own watermark, from the events of all files up to the last
but one before it. Totals of windows that earlier micro-batches began are read from Gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from clickscore.functions.events import clean_price, parse_event_time
from clickscore.operators.ordered import ordered_scan
from clickscore.operators.reports import latest_versions
from clickscore.operators.windows import DEFAULT_WINDOW, SESSION, add_scores, window_features
from clickscore.schemas import GOLD_FIELDS, GOLD_LOG_SCHEMA, RAW_EVENT_SCHEMA
from clickscore.sources.lakehouse import Lakehouse, read_batches
from clickscore.sources.models import Coefficients
from clickscore.streaming.job import ScoringModel, model_lookups
from clickscore.streaming.layers import DEFAULT_WATERMARK, GoldBatchWriter, drain_bronze, raise_if_failed, wait_for_commit_log

FILE_FIELDS = (T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType()))
# What Gold keeps beside its own columns: the landing file's number, and the one total that no Gold column tells.
_VERSION_FIELDS = (T.StructField("version", T.LongType()), T.StructField("weighted_energy", T.DoubleType()))
_LOG_SCHEMA = T.StructType([*GOLD_LOG_SCHEMA.fields, *_VERSION_FIELDS])
_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("version", T.LongType()),
    T.StructField("latest", T.TimestampType()), T.StructField("batch_id", T.LongType()),
])
_TOTALS = ("cart_value", "depth", "weighted_energy")


class FileVersionWriter:
    """foreachBatch sink for Bronze rows: scores them and writes each landing file's versions to Gold.

    The files of a micro-batch are numbered first, on from those of the batches
    before, and kept as a table of their own. A batch run again after a failure reads only
    what earlier batches wrote, so it writes the same rows, as a new revision.
    """

    def __init__(self, lake: Lakehouse, norm_lookup: DataFrame, coeffs: Coefficients, watermark: str = DEFAULT_WATERMARK,
                 window: str = DEFAULT_WINDOW):
        self.lake, self.norms, self.coeffs = lake, norm_lookup, coeffs
        self.delay, self.window = F.expr(f"INTERVAL {watermark}"), window
        self.files_dir = f"{lake.root}/landed_files"
        self.write_files, self.write_gold = GoldBatchWriter(self.files_dir), GoldBatchWriter(lake.gold)

    def _numbered(self, events: DataFrame, batch_id: int) -> DataFrame:
        """(file_name, landed_at, version, watermark) for the files of this micro-batch."""
        spark = events.sparkSession
        latest = F.max(F.when(F.col("product_id").isNotNull(), F.col("timestamp"))).alias("latest")
        found = ordered_scan(events.groupBy("landed_at", "file_name").agg(latest), ["landed_at", "file_name"], "latest", "n", "through")
        n, before, before_last = 0, None, None
        if batch_id:
            known = read_batches(spark, self.files_dir, _FILES_SCHEMA).where(F.col("batch_id") < batch_id)
            latest_us = F.max(F.unix_micros("latest"))
            n, before = known.agg(F.count("*"), latest_us).first()
            before_last = known.where(F.col("version") < n - 1).agg(latest_us).first()[0]
        found = found.withColumn("version", F.col("n") + n).checkpoint()
        self.write_files(found.select("file_name", "version", "latest"), batch_id)
        marks = found.select((F.col("n") + 2).alias("n"), "through")
        before, before_last = (F.timestamp_micros(F.lit(t).cast("long")) for t in (before, before_last))
        seen = F.when(F.col("n") == 0, before_last).otherwise(F.greatest("through", before))
        return found.drop("through").join(marks, "n", "left").select("file_name", "landed_at", "version", (seen - self.delay).alias("watermark"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.withColumns({"timestamp": parse_event_time("event_time"), "price_val": clean_price("price")})
        files = self._numbered(events.where(F.col("file_name").isNotNull()), batch_id)
        matched = events.join(self.norms, F.col("product_id") == F.col("word")).join(files, ["file_name", "landed_at"])
        on_time = F.col("watermark").isNull() | (F.window("timestamp", self.window)["end"] > F.col("watermark"))
        totals = window_features(matched.where(F.col("timestamp").isNotNull()).where(on_time), "timestamp", self.window, "version")
        if batch_id:
            log = read_batches(spark, self.lake.gold, _LOG_SCHEMA).where(F.col("batch_id") < batch_id)
            oldest = files.agg(F.min(F.coalesce("watermark", F.lit(0).cast("timestamp"))).alias("oldest"))
            latest = latest_versions(log.drop("batch_id").withColumnRenamed("version", "batch_id"))
            begun = latest.join(F.broadcast(oldest), F.col("window.end") > F.col("oldest"))
            totals = totals.unionByName(begun.select("window", SESSION, F.lit(-1).cast("long").alias("version"), *_TOTALS))
        so_far = Window.partitionBy("window", SESSION).orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
        totals = totals.select("window", SESSION, "version", *(F.sum(c).over(so_far).alias(c) for c in _TOTALS))
        scored = add_scores(totals.where("version >= 0"), self.coeffs)
        self.write_gold(scored.select(*GOLD_FIELDS, *(f.name for f in _VERSION_FIELDS)), batch_id)


def run_change_log(spark: SparkSession, landing_dir: str, lakehouse_root: str, model: ScoringModel,
                   window: str = DEFAULT_WINDOW, watermark: str = DEFAULT_WATERMARK,
                   max_files_per_trigger: int | None = None) -> Lakehouse:
    """Take every file landed so far through Bronze and into the change log, then stop.

    Running it again later goes on from the checkpoints. The log doesn't depend on how many files share a micro-batch.
    """
    lake = Lakehouse(lakehouse_root.rstrip("/"))
    drain_bronze(spark, landing_dir, lake, max_files_per_trigger, with_file=True)
    wait_for_commit_log(spark, lake.bronze)
    norms = model_lookups(model)[1]
    rows = spark.readStream.schema(T.StructType([*RAW_EVENT_SCHEMA.fields, *FILE_FIELDS])).parquet(lake.bronze)
    gold = (
        rows.writeStream.foreachBatch(FileVersionWriter(lake, norms, model.coefficients, watermark, window))
        .option("checkpointLocation", lake.checkpoint("gold")).trigger(availableNow=True).start()
    )
    gold.awaitTermination()
    raise_if_failed(gold)
    return lake


def read_change_log(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Gold's columns with ``batch_id``, the number of the landing file that wrote the row."""
    return read_batches(spark, lake.gold, _LOG_SCHEMA).select(F.col("version").alias("batch_id"), *GOLD_FIELDS)
