"""The landing folder: JSON Lines files with one event object per line.

The stream reads the five event fields under a fixed schema of strings.
Spark's JSON parser keeps a JSON number's text (2000123.0 stays "2000123.0"),
decodes \\u escapes, ignores other fields and turns a line that is not valid
JSON into a row of nulls. The same parser backs ``from_json``, so a table of
raw lines parses exactly as the files do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscore.schemas import HISTORY_FIELDS, RAW_EVENT_FIELDS, RAW_EVENT_SCHEMA

CORRUPT_COL = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(list(RAW_EVENT_SCHEMA.fields) + [T.StructField(CORRUPT_COL, T.StringType(), True)])
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COL,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def is_json(body: str) -> Column:
    """Whether a line is exactly one JSON value: text after it, or a blank line, is not.

    Spark's functions stop reading at the end of the first value, so the line is counted as
    an item of an array, alone and before another item.
    """
    def items(after: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit(after)))

    return F.coalesce((items("]") == 1) & (items(",0]") == 2), F.lit(False))


def parse_landing_lines(lines: DataFrame, body: str = "body", keep: tuple[str, ...] = ("file_name", "line_no"),
                        with_malformed: bool = False) -> DataFrame:
    """Parse a table of raw landing lines under the five-field schema.

    Keeps the ``keep`` columns (the line's origin) and adds the five text
    fields, all null unless the line is a JSON object. With ``with_malformed`` a boolean
    ``malformed`` column tells lines that are not valid JSON; numbers, null and arrays are valid.
    """
    keep_cols = [k for k in keep if k in lines.columns]
    parsed = lines.select(
        *keep_cols, F.from_json(F.col(body), _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_j"), is_json(body).alias("_valid"),
        F.coalesce(F.col(body).rlike(r"^\s*\{"), F.lit(False)).alias("_object"),
    )
    broken = ~F.col("_valid") | (F.col("_object") & F.col(f"_j.{CORRUPT_COL}").isNotNull())
    read = F.col("_object") & ~broken
    cols = [F.col(k) for k in keep_cols] + [F.when(read, F.col(f"_j.{n}")).alias(n) for n in RAW_EVENT_FIELDS]
    if with_malformed:
        cols.append(broken.alias("malformed"))
    return parsed.select(*cols)


def type_drift_flags(body: str = "body") -> dict:
    """Column flags for a raw line: product id written as a number with a point or exponent, price as text.

    Only the event's own fields count, not those of objects inside it.
    """
    def written_as(field: str, types: str) -> Column:
        value = F.try_variant_get(F.try_parse_json(F.col(body)), f"$.{field}", "variant")
        return F.coalesce(F.schema_of_variant(value).rlike(f"^({types})"), F.lit(False))

    digits = F.get_json_object(F.col(body), "$.product_id")
    return {
        "float_product_id": written_as("product_id", "DECIMAL|DOUBLE|FLOAT|BIGINT") & digits.rlike("[.eE]"),
        "text_price": written_as("price", "STRING"),
    }


def read_landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                        with_file_name: bool = False) -> DataFrame:
    """Stream new JSON Lines files of the landing folder under the fixed schema.

    Files are taken oldest first by modification time; ``max_files_per_trigger``
    bounds a micro-batch. Files copied in with an old date are read too: their
    age has no limit, at the cost of remembering every file name. Each line is
    one row, blank and broken ones included, parsed like a table of lines.
    ``with_file_name`` adds the name of each line's file as ``file_name``, and its modification time as ``landed_at``.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.text(landing_dir)
    if with_file_name:
        lines = lines.select("value", F.col("_metadata.file_name").alias("file_name"),
                             F.col("_metadata.file_modification_time").alias("landed_at"))
    return parse_landing_lines(lines, body="value", keep=("file_name", "landed_at"))


def export_landing_files(events: DataFrame, out_dir: str, rows_per_file: int = 1000,
                         fields: tuple[str, ...] = HISTORY_FIELDS) -> None:
    """Write events as JSON Lines files of at most ``rows_per_file`` lines.

    Every field is written as a JSON string (or left out when null), never as
    a number, so '2000123' and '2000123.0' keep their exact text and still join
    to the vectors after the round trip.
    """
    (
        events.select(*[F.col(n).cast("string").alias(n) for n in fields])
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", int(rows_per_file))
        .option("ignoreNullFields", "true")
        .json(out_dir)
    )


def read_exported_files(spark: SparkSession, path: str, fields: tuple[str, ...] = HISTORY_FIELDS) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in fields])
    return spark.read.schema(schema).json(path)
