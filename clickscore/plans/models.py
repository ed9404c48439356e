"""Queries over the published vectors and coefficients, and the model store.

A model store is a folder with one sub-folder per version holding
``vectors`` (word, vector) and ``coefficients`` (one JSON row). Jobs that write
to a store default to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.functions.vectors import l1_norm
from clickscore.plans import inputs
from clickscore.session import work_dir
from clickscore.sources import models as model_store
from clickscore.sources.files import read_table
from clickscore.sources.vectors import load_vectors, save_vectors, version_vectors


def vector_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, version, l1_norm) for every product-vector row."""
    vectors = read_table(spark, tables_dir, "product_vectors")
    return vectors.select("word", "version", l1_norm("vector").alias("l1_norm"))


def vectors_load(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(word, prod_vec) of one version."""
    return inputs.vectors(spark, tables_dir, version)


def model_load(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """The stored coefficients of one version; fails when absent or incomplete."""
    return model_store.load_model(inputs.coefficient_table(spark, tables_dir), version)


def model_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective coefficients per version under the 'trained' and 'demo' profiles."""
    return model_store.model_profile(inputs.coefficient_table(spark, tables_dir))


def vectors_save(spark: SparkSession, tables_dir: str, version: str = "v2", store_dir: str | None = None) -> DataFrame:
    """Save one version's vectors to its store location (replacing it), then read it back."""
    store = store_dir or work_dir(spark, "model-store")
    vectors = version_vectors(read_table(spark, tables_dir, "product_vectors"), version, vec_out="vector")
    save_vectors(vectors, store, version)
    return load_vectors(spark, store, version)


def model_save(spark: SparkSession, tables_dir: str, version: str = "v2", store_dir: str | None = None) -> DataFrame:
    """Store one version's coefficients by name, then read them back."""
    store = store_dir or work_dir(spark, "model-store")
    row = model_store.load_model(inputs.coefficient_table(spark, tables_dir), version)
    model_store.save_coefficients(row, store, version)
    return model_store.read_coefficients(spark, store, version)


def model_publish(spark: SparkSession, tables_dir: str, source_version: str = "v2", new_version: str = "v4",
                  store_dir: str | None = None) -> DataFrame:
    """Publish a version's vectors and coefficients together under a new name, then read it back.

    Fails, publishing nothing, when the source coefficients are incomplete,
    the source has no vectors, or the new name already exists.
    """
    store = store_dir or work_dir(spark, "model-store")
    coeffs = inputs.coefficient_table(spark, tables_dir)
    taken = tuple(r["version"] for r in coeffs.select("version").distinct().collect())
    row = coeffs.where(F.col("version") == F.lit(source_version)).select(*model_store.COEFFICIENTS)
    vectors = version_vectors(read_table(spark, tables_dir, "product_vectors"), source_version, vec_out="vector")
    model_store.publish_version(spark, vectors, row, store, new_version, taken_versions=taken)
    return model_store.published_version(spark, store, new_version)
