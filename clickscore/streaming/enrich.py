"""Stateless enrichment of a stream of raw landing lines.

Lines arrive as a table of (file_name, line_no, body) — for example the raw
lines a collector appends to a folder — and are parsed with the landing JSON
schema and joined to a static vector lookup. Because the join is stateless
and nothing is aggregated, the result does not depend on how lines are split
into micro-batches, and late lines are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickscore.functions.events import clean_price, parse_event_time
from clickscore.sources.files import hadoop_path
from clickscore.sources.landing import parse_landing_lines

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

ENRICHED_COLUMNS = ("file_name", "line_no", "user_session", "event_type", "timestamp", "price_val", "prod_vec")


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table of raw lines; ``path`` is its folder or a single Parquet file."""
    fs, jpath = hadoop_path(spark, path)
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.exists(jpath) and not fs.getFileStatus(jpath).isDirectory():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(str(jpath.getParent()))
    return reader.parquet(path)


def enrich_lines(lines: DataFrame, vector_lookup: DataFrame) -> DataFrame:
    """Parsed lines that match a vector: origin, session, type, timestamp, price_val, prod_vec."""
    parsed = parse_landing_lines(lines).select(
        "file_name",
        "line_no",
        "user_session",
        "event_type",
        "product_id",
        parse_event_time("event_time").alias("timestamp"),
        clean_price("price").alias("price_val"),
    )
    joined = parsed.join(vector_lookup, parsed["product_id"] == vector_lookup["word"], "inner")
    return joined.select(*ENRICHED_COLUMNS)
