"""The exported event history: every field is raw text.

The export may come as CSV with a header or as a table; either way the nine
event fields are read as strings with no type inference, so values such as
'2000123.0', ' 2000123' or 'nan' reach the cleaning step exactly as written.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscore.schemas import HISTORY_FIELDS, RAW_EVENT_FIELDS
from clickscore.sources.files import first_line, list_files

IMPORT_COLUMNS = ("line_no", *HISTORY_FIELDS)
# Stands for an unquoted empty field while the files are read, so that "" stays empty text.
_NOTHING = "\x00"


def read_history_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Read a CSV export by its header, in whatever order; all nine fields are strings.

    Files read together must share one header. A missing column is an error.

    White space inside fields is kept. With the default ``null_value`` an empty
    field reads as null; an export that marks nulls (for example ``\\N``)
    keeps empty strings apart from nulls when read with that marker.
    """
    found = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    missing = [name for name in HISTORY_FIELDS if name not in found.columns]
    if missing:
        raise ValueError(f"the export at {path} lacks the columns {', '.join(missing)}")
    return found.select(*HISTORY_FIELDS)


def import_history_csv(spark: SparkSession, path: str, columns: tuple[str, ...] = IMPORT_COLUMNS) -> DataFrame:
    """Import a folder of CSV exports whose files may order their columns differently or have more of them.

    Every file starts with a header line, and each of ``columns`` is taken from
    where the file's own header has it. A file without one of them, or with one
    of them twice, is an error that names the file and the column. All values are
    text exactly as written, except that ``line_no`` becomes a number. An empty field is null, ``""``
    is empty text; quotes within quoted values are doubled, and quoted values may
    hold line breaks. A folder without files gives no rows.

    Only the first line of each file is read ahead; files with equal headers are
    then read together. Quoted line breaks mean that one file is one task, so
    exports should come in files of up to a few hundred megabytes.
    """
    files = list_files(spark, path)
    with ThreadPoolExecutor(16) as pool:
        headers = pool.map(lambda file: tuple(next(csv.reader([first_line(spark, file)]), ())), files)
    layouts = defaultdict(list)
    for file, header in zip(files, headers):
        for name in columns:
            if header.count(name) != 1:
                raise ValueError(f"{file} has {header.count(name) or 'no'} columns named {name}")
        layouts[header].append(file)
    parts = [_read_layout(spark, header, same, columns) for header, same in layouts.items()]
    text = T.StructType([T.StructField(name, T.StringType()) for name in columns])
    rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], text)
    return rows.select(*[F.col(n).cast("long").alias(n) if n == "line_no" else F.col(n) for n in columns])


def _read_layout(spark: SparkSession, header: tuple[str, ...], files: list[str], columns: tuple[str, ...]) -> DataFrame:
    places = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
    found = (
        spark.read.schema(places)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", _NOTHING)
        .option("emptyValue", "")
        .csv(files)
    )
    return found.select(*[F.col(f"c{header.index(name)}").alias(name) for name in columns])


def history_text(history: DataFrame, order_col: str | None = "line_no") -> DataFrame:
    """Project the history to its order column (if present) and nine text fields."""
    cols = [F.col(n).cast("string").alias(n) for n in HISTORY_FIELDS]
    if order_col and order_col in history.columns:
        cols = [F.col(order_col)] + cols
    return history.select(*cols)


def raw_projection(events: DataFrame) -> DataFrame:
    """The five raw fields the scoring stream uses, in order, unchanged."""
    return events.select(*RAW_EVENT_FIELDS)
