"""Product vectors: product id text -> 32 numbers, one table per model version.

A published vector table has ``word``, ``version`` and ``vector``. Rows equal
in (version, word) are copies, so loading keeps one of them. A version saved
by this library lives at its own location ``<store>/<version>/vectors``; each
save adds a revision there and readers see the latest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscore.functions.vectors import l1_norm, vector_as_array
from clickscore.sources.files import latest_revision, next_revision


def _as_double_array(df: DataFrame, col: str) -> "F.Column":
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.ArrayType):
        return F.col(col).cast(T.ArrayType(T.DoubleType()))
    return vector_as_array(col)


def version_vectors(vectors: DataFrame, version: str, vec_out: str = "prod_vec") -> DataFrame:
    """One version's vectors as (word, prod_vec array<double>), one row per word.

    The version filter reaches the Parquet scan. Duplicate copies of a word
    collapse to one row; words are neither trimmed nor parsed.
    """
    picked = vectors.where(F.col("version") == F.lit(version))
    return picked.select("word", _as_double_array(picked, "vector").alias(vec_out)).dropDuplicates(["word"])


def energy_lookup(vectors: DataFrame) -> DataFrame:
    """(word, l1_norm) from (word, prod_vec): the only vector data scoring needs.

    Computing the norm once per product keeps the broadcast side at two narrow
    columns and takes the per-event vector fold out of the hot path.
    """
    return vectors.select("word", l1_norm("prod_vec").alias("l1_norm"))


def vectors_location(store_dir: str, version: str) -> str:
    return f"{store_dir.rstrip('/')}/{version}/vectors"


def save_vectors(vectors: DataFrame, store_dir: str, version: str) -> str:
    """Make ``vectors`` the contents of a version's vector location.

    ``vectors`` holds (word, vector) with vector as array<double> or an MLlib
    vector. The rows go to a new revision, so readers see exactly these rows
    and none of the earlier ones, for any word; nothing is deleted.
    """
    path = next_revision(vectors.sparkSession, vectors_location(store_dir, version))
    (
        vectors.select(F.col("word").cast("string"), _as_double_array(vectors, "vector").alias("vector"))
        .write.mode("errorifexists")
        .parquet(path)
    )
    return path


def load_vectors(spark: SparkSession, store_dir: str, version: str) -> DataFrame:
    """A saved version's vectors as (word, vector): its latest complete revision."""
    path = latest_revision(spark, vectors_location(store_dir, version))
    if path is None:
        raise FileNotFoundError(f"no saved vectors for version {version!r} under {store_dir}")
    return spark.read.parquet(path)
