"""Reading tables, and telling rows apart by content.

Row numbers handed out at run time change when lost work is repeated, so the
operators identify a row by a 128-bit hash of its values instead. Rows that are
equal in every column share that key and get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but these characters.
SEPARATORS = r"\x20\x09-\x0D"
WORD = rf"[^{SEPARATORS}]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def content_key(*cols: Column | str) -> Column:
    """A struct of two independent 64-bit hashes of the columns."""
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit(1), *cols).alias("b"))


def wrapped(df: DataFrame, name: str = "doc") -> DataFrame:
    """The whole row as one struct column, so that working columns can't clash with its names."""
    return df.select(F.struct("*").alias(name))


def unwrapped(df: DataFrame, *added: str, name: str = "doc") -> DataFrame:
    """The row's own columns and the ``added`` ones; an added column replaces one of the same name."""
    fields = [f for f in df.schema[name].dataType.names if f.lower() not in {a.lower() for a in added}]
    return df.select(*(F.col(name).getField(f).alias(f) for f in fields), *added)


def spread_join(left: DataFrame, right: DataFrame, on: str, by: Column, how: str = "left", shares: int = 32) -> DataFrame:
    """Joins many rows to a small table with one row per key, without bringing all rows of a key together.

    The rows of a key are dealt to ``shares`` by the column ``by``, which should
    differ among them; each share meets its own copy of the small table's row.
    """
    dealt = left.withColumn("share", F.pmod(F.xxhash64(by), F.lit(shares)))
    copied = right.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    return dealt.join(copied, [on, "share"], how).drop("share")
