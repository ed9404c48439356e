"""Working off a backlog of landing files in steps of bounded size.

Bronze takes a few files at a time. While Silver and Gold take a step, Bronze
writes the next one, but puts it in place only when both are done. So no layer ever
takes more than one step's lines at once, however large the backlog is. Each layer keeps
its own checkpoint; a job that was stopped goes on with the step it was in.

The tables lie under their own root, one ``step=N`` (Gold: ``batch_id=N``) folder
per step. They are not shared with the continuously running layers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from clickscore.functions.events import parse_event_time
from clickscore.operators.windows import DEFAULT_WINDOW
from clickscore.schemas import RAW_EVENT_FIELDS, RAW_EVENT_SCHEMA, SILVER_SCHEMA
from clickscore.session import conf_set
from clickscore.sources.files import make_dirs, path_exists, rename
from clickscore.sources.lakehouse import Lakehouse, read_gold
from clickscore.sources.landing import read_landing_stream
from clickscore.streaming.job import ScoringModel, model_lookups
from clickscore.streaming.layers import (
    DEFAULT_WATERMARK, GoldBatchWriter, enrich_stream, gold_stream, start_with_state_partitions,
)

DEFAULT_MAX_FILES = 4
_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_STEP = T.StructField("step", T.LongType())


class StepWriter:
    """foreachBatch sink that moves each micro-batch into ``step=N`` with one rename.

    A step run again after a failure has the same rows, so one that is already in
    place stays. ``turn`` runs when the rows are written, and the step is only
    moved into place once it returns.
    """

    def __init__(self, table_dir: str, turn: Callable[[], None] | None = None):
        self.table_dir = table_dir
        self.turn = turn

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{self.table_dir}/step={int(batch_id)}"
        if path_exists(spark, target):
            return
        staged = f"{self.table_dir}/_staging/{int(batch_id)}-{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(staged)
        if self.turn:
            self.turn()
        if not rename(spark, staged, target):
            raise RuntimeError(f"could not move step {batch_id} to {target}")


def _bronze_steps(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Bronze as a stream. All files that are new belong to one step, so each micro-batch is one step."""
    return spark.readStream.schema(RAW_EVENT_SCHEMA).option("recursiveFileLookup", "true").parquet(lake.bronze)


def _start(spark: SparkSession, stream: DataFrame, sink, checkpoint: str, mode: str = "append",
           state_partitions: int | None = None, **trigger) -> StreamingQuery:
    """Start a layer without the extra batches that only move the watermark: batch N is always step N."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    before = spark.conf.get(_NO_DATA_BATCHES)
    spark.conf.set(_NO_DATA_BATCHES, "false")
    try:
        return start_with_state_partitions(spark, writer.trigger(**trigger).start, state_partitions)
    finally:
        spark.conf.set(_NO_DATA_BATCHES, before)


def catch_up(spark: SparkSession, landing_dir: str, lake: Lakehouse, model: ScoringModel,
             max_files: int = DEFAULT_MAX_FILES, watermark: str = DEFAULT_WATERMARK, window: str = DEFAULT_WINDOW,
             state_partitions: int | None = None) -> DataFrame:
    """Take every waiting landing file through all three layers, ``max_files`` at a time, and report on the steps.

    Files are taken oldest first. Returns ``step_report`` for all steps so far,
    those of earlier runs included.
    """
    for table in (lake.bronze, lake.silver):
        make_dirs(spark, table)
    vectors, norms = model_lookups(model)
    silver = enrich_stream(_bronze_steps(spark, lake), vectors, watermark).select(*SILVER_SCHEMA.fieldNames())
    gold = gold_stream(_bronze_steps(spark, lake), norms, model.coefficients, window, watermark)
    followers = []

    def followed() -> None:
        for query in followers:
            query.processAllAvailable()

    # Silver and Gold look for new steps among all folders of Bronze, by default with a task for each.
    tasks = spark.sparkContext.defaultParallelism
    with conf_set(spark, spark__sql__sources__parallelPartitionDiscovery__parallelism=tasks):
        try:
            followers.append(_start(spark, silver, StepWriter(lake.silver), lake.checkpoint("silver"), processingTime="0 seconds"))
            followers.append(_start(spark, gold, GoldBatchWriter(lake.gold), lake.checkpoint("gold"), "update", state_partitions,
                                    processingTime="0 seconds"))
            followed()  # a step that Bronze had finished when an earlier run stopped
            landing = read_landing_stream(spark, landing_dir, max_files, with_file_name=True)
            bronze = _start(spark, landing.select(*RAW_EVENT_FIELDS, "file_name"), StepWriter(lake.bronze, followed),
                            lake.checkpoint("bronze"), availableNow=True)
            bronze.awaitTermination()
            followed()
        finally:
            for query in followers:
                query.stop()
    return step_report(spark, lake, watermark, window)


def step_report(spark: SparkSession, lake: Lakehouse, watermark: str = DEFAULT_WATERMARK,
                window: str = DEFAULT_WINDOW) -> DataFrame:
    """What each step did: files, rows per layer, late rows and the watermark that decided on them.

    The watermark of a step follows the events of all steps up to the last but
    one, because Spark filters late rows by the watermark of the batch before. Late
    rows are in Silver but add nothing to Gold. No steps give an empty report.
    """
    raw = T.StructType([*RAW_EVENT_SCHEMA.fields, T.StructField("file_name", T.StringType()), _STEP])
    seen = F.when(F.col("product_id").isNotNull(), parse_event_time("event_time"))
    steps = spark.read.schema(raw).parquet(lake.bronze).groupBy("step").agg(
        F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("bronze_rows"), F.max(seen).alias("_latest")
    )
    # One row per step, so a single ordered pass over them is small.
    earlier = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -2)
    marks = steps.withColumn("watermark", F.max("_latest").over(earlier) - F.expr(f"INTERVAL {watermark}"))
    silver = spark.read.schema(T.StructType([*SILVER_SCHEMA.fields, _STEP])).parquet(lake.silver)
    ends = silver.where(F.col("timestamp").isNotNull()).select("step", F.window("timestamp", window)["end"].alias("_end"))
    late = ends.join(F.broadcast(marks.select("step", "watermark")), "step").where(F.col("_end") <= F.col("watermark"))
    written = read_gold(spark, lake.gold, with_batch_id=True).withColumnRenamed("batch_id", "step")
    for table, name in ((silver, "silver_rows"), (late, "late_rows"), (written, "gold_rows")):
        marks = marks.join(table.groupBy("step").agg(F.count(F.lit(1)).alias(name)), "step", "left")
    return marks.select(
        F.col("step").alias("batch_id"), "files", "bronze_rows",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("silver_rows", "late_rows", "gold_rows")], "watermark",
    )
