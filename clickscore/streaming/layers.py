"""The three streaming layers of the scoring job.

* Bronze: landing JSON files -> five raw text fields, appended unchanged.
* Silver: Bronze rows with parsed time and price, joined to product vectors.
* Gold:   Bronze rows enriched the same way, aggregated per (window, session),
          scored and routed; each micro-batch replaces its own ``batch_id``
          partition of the Gold change log.

Silver and Gold both read Bronze as a stream, each with its own checkpoint,
so they advance independently. The watermark is set before the vector join,
as the enrichment plan defines it, so events of unknown products still move
event time forward.
"""

from __future__ import annotations

import time
import uuid


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickscore.functions.events import clean_price, parse_event_time
from clickscore.operators.windows import DEFAULT_WINDOW, add_scores, gold_rows, window_features
from clickscore.schemas import RAW_EVENT_FIELDS, RAW_EVENT_SCHEMA
from clickscore.session import conf_set
from clickscore.sources.files import hadoop_path, list_names, make_dirs, next_revision, path_exists, rename
from clickscore.sources.lakehouse import Lakehouse, bootstrap_table
from clickscore.sources.landing import read_landing_stream
from clickscore.sources.models import Coefficients

DEFAULT_WATERMARK = "10 minutes"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger``: 'available_now' (drain what exists, then stop), or a processing interval."""
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_with_state_partitions(spark: SparkSession, start, state_partitions: int | None):
    """Run ``start()`` with ``state_partitions`` as the shuffle width of a new stateful query.

    A stateful query fixes its number of state partitions at its first start
    and keeps it in the checkpoint, so the value is chosen for the stream's
    lifetime instead of inherited from the session's batch setting. Restarts
    use the checkpointed value whatever is passed here.
    """
    if not state_partitions:
        return start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(int(state_partitions)))
    try:
        return start()
    finally:
        spark.conf.set(key, before)


def start_bronze(spark: SparkSession, landing_dir: str, lake: Lakehouse, trigger: str | None = "available_now",
                 max_files_per_trigger: int | None = None, with_file: bool = False) -> StreamingQuery:
    """Append every landing line to Bronze under the fixed five-field schema.

    Creates the landing folder and an empty typed Bronze table if missing.
    No validation or deduplication: malformed lines become all-null rows and
    repeated lines stay repeated. Offsets live in Bronze's own checkpoint, so a
    restart neither loses nor repeats a file. ``with_file`` adds each line's ``file_name`` and ``landed_at``.
    """
    make_dirs(spark, landing_dir)
    bootstrap_table(spark, lake.bronze, RAW_EVENT_SCHEMA)
    origin = ("file_name", "landed_at") if with_file else ()
    raw = read_landing_stream(spark, landing_dir, max_files_per_trigger, with_file).select(*RAW_EVENT_FIELDS, *origin)
    writer = raw.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", lake.checkpoint("bronze")
    )
    return with_trigger(writer, trigger).start(lake.bronze)


def drain_bronze(spark: SparkSession, landing_dir: str, lake: Lakehouse, max_files_per_trigger: int | None = None,
                 with_file: bool = False) -> StreamingQuery:
    """Append every file landed so far to Bronze, then stop; returns the finished query.

    Spark looks up the files of a micro-batch in a task each, which takes longer than reading small
    ones. Here a few tasks per core share them. The setting must hold until the query ends.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    with conf_set(spark, spark__sql__sources__parallelPartitionDiscovery__parallelism=tasks):
        query = start_bronze(spark, landing_dir, lake, "available_now", max_files_per_trigger, with_file)
        query.awaitTermination()
    raise_if_failed(query)
    return query


def raise_if_failed(query: StreamingQuery) -> None:
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def wait_for_commit_log(spark: SparkSession, table_dir: str, timeout_s: float = 120.0) -> None:
    """Block until a streaming sink's commit log exists, so readers follow it."""
    deadline = time.time() + timeout_s
    while not path_exists(spark, f"{table_dir}/_spark_metadata"):
        if time.time() > deadline:
            raise TimeoutError(f"no stream commit log appeared under {table_dir}")
        time.sleep(0.2)


def read_bronze_stream(spark: SparkSession, lake: Lakehouse, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze's committed rows, then every later commit, as a stream."""
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(lake.bronze)


def enrich_stream(raw: DataFrame, lookup: DataFrame, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Parse time and price, set the watermark, then inner-join the vector lookup.

    Rows with a null or unknown product are left out; rows with a null time
    are kept (only stateful operators drop late or untimed rows).
    """
    typed = raw.select(
        *RAW_EVENT_FIELDS, parse_event_time("event_time").alias("timestamp"), clean_price("price").alias("price_val")
    ).withWatermark("timestamp", watermark)
    return typed.join(lookup, typed["product_id"] == lookup["word"], "inner").drop(lookup["word"])


def start_silver(spark: SparkSession, lake: Lakehouse, vector_lookup: DataFrame, trigger: str | None = "available_now",
                 watermark: str = DEFAULT_WATERMARK, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append enriched Bronze rows (five fields, timestamp, price_val, prod_vec) to Silver."""
    enriched = enrich_stream(read_bronze_stream(spark, lake, max_files_per_trigger), vector_lookup, watermark)
    silver = enriched.select(*RAW_EVENT_FIELDS, "timestamp", "price_val", "prod_vec")
    writer = silver.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", lake.checkpoint("silver")
    )
    return with_trigger(writer, trigger).start(lake.silver)


def gold_stream(raw: DataFrame, norm_lookup: DataFrame, coeffs: Coefficients, window: str = DEFAULT_WINDOW,
                watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Scored rows per (window, session), updated as events arrive.

    State per key is three running values (cart value, depth, energy); the
    watermark closes windows ten minutes behind the latest event time.
    """
    enriched = enrich_stream(raw, norm_lookup, watermark)
    return gold_rows(add_scores(window_features(enriched, "timestamp", window), coeffs))


class GoldBatchWriter:
    """foreachBatch sink: each micro-batch becomes a revision of its ``batch_id`` partition.

    A batch is written to a hidden staging folder and moved into
    ``batch_id=N/rev=M`` with one rename, so readers never see part of a batch.
    A batch run again after a failure is read and written like any other, as a
    new revision that replaces the earlier one for readers; other batch ids are
    never touched and nothing is deleted. The batch must always be read in
    full: the query's state is only committed by the tasks that read it.
    """

    def __init__(self, gold_dir: str):
        self.gold_dir = gold_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{self.gold_dir}/_staging/batch_id={int(batch_id)}-{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(staged)
        self._commit(spark, staged, batch_id)

    def write_all(self, log: DataFrame) -> None:
        """Append the batches of a log with ``batch_id``, in order, each as its own revision.

        One job writes the rows of all of them. Batches without rows write nothing.
        """
        spark = log.sparkSession
        staged = f"{self.gold_dir}/_staging/{uuid.uuid4().hex}"
        first = log.repartition("batch_id").withColumn("rev", F.lit("000001"))
        first.write.partitionBy("batch_id", "rev").mode("errorifexists").parquet(staged)
        make_dirs(spark, self.gold_dir)
        present = set(list_names(spark, self.gold_dir))
        fs, root = hadoop_path(spark, self.gold_dir)
        Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for batch_id in sorted(int(name[9:]) for name in list_names(spark, staged) if name.startswith("batch_id=")):
            name = f"batch_id={batch_id}"
            if name in present:
                self._commit(spark, f"{staged}/{name}/rev=000001", batch_id)
            elif not fs.rename(Path(f"{staged}/{name}"), Path(root, name)):
                raise RuntimeError(f"could not commit Gold batch {batch_id} to {self.gold_dir}")

    def _commit(self, spark: SparkSession, staged: str, batch_id: int) -> None:
        folder = f"{self.gold_dir}/batch_id={int(batch_id)}"
        make_dirs(spark, folder)
        target = next_revision(spark, folder)
        if not rename(spark, staged, target):
            raise RuntimeError(f"could not commit Gold batch {batch_id} to {target}")


def start_gold(spark: SparkSession, lake: Lakehouse, norm_lookup: DataFrame, coeffs: Coefficients,
               trigger: str | None = "available_now", window: str = DEFAULT_WINDOW,
               watermark: str = DEFAULT_WATERMARK, max_files_per_trigger: int | None = None,
               state_partitions: int | None = None) -> StreamingQuery:
    """Stream Bronze into the Gold change log, one partition per micro-batch."""
    scored = gold_stream(read_bronze_stream(spark, lake, max_files_per_trigger), norm_lookup, coeffs, window, watermark)
    writer = (
        scored.writeStream.outputMode("update")
        .foreachBatch(GoldBatchWriter(lake.gold))
        .option("checkpointLocation", lake.checkpoint("gold"))
    )
    return start_with_state_partitions(spark, with_trigger(writer, trigger).start, state_partitions)
