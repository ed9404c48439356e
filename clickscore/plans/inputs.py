"""Loading the standard inputs from a folder of tables.

A tables folder holds ``event_history`` (the exported event log as text),
``landing_lines`` (raw landing JSON lines with their file and line number),
``product_vectors`` (word, version, vector) and ``model_coeffs`` (one row of
coefficients per version).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscore.functions.events import clean_price, parse_event_time
from clickscore.functions.vectors import l1_norm
from clickscore.operators.enrich import NORM_LOOKUP_MAX_ROWS, VECTOR_LOOKUP_MAX_ROWS, attach_vectors
from clickscore.sources.files import read_table
from clickscore.sources.history import history_text
from clickscore.sources.landing import parse_landing_lines
from clickscore.sources.models import Coefficients, effective_coefficients
from clickscore.sources.vectors import energy_lookup, version_vectors


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_text(read_table(spark, tables_dir, "event_history"))


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines").select("file_name", "line_no", "body")


def vectors(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(word, prod_vec) of one version."""
    return version_vectors(read_table(spark, tables_dir, "product_vectors"), version)


def norm_lookup(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(word, l1_norm) of one version: all that scoring needs from the vectors."""
    return energy_lookup(vectors(spark, tables_dir, version))


def coefficient_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_coeffs")


def coefficients(spark: SparkSession, tables_dir: str, version: str = "v1", profile: str = "demo") -> Coefficients:
    return effective_coefficients(coefficient_table(spark, tables_dir), version, profile)


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines parsed under the five-field schema, with file_name and line_no."""
    return parse_landing_lines(landing_lines(spark, tables_dir))


def enrich_events(events: DataFrame, lookup: DataFrame, max_broadcast_rows: int = NORM_LOOKUP_MAX_ROWS) -> DataFrame:
    """Parsed events with ``timestamp`` and ``price_val``, joined to a lookup on product id."""
    typed = events.select(
        "*", parse_event_time("event_time").alias("timestamp"), clean_price("price").alias("price_val")
    )
    return attach_vectors(typed, lookup, max_broadcast_rows=max_broadcast_rows)


def enriched_lines(spark: SparkSession, tables_dir: str, version: str = "v1", with_vectors: bool = False) -> DataFrame:
    """Landing lines that match a vector, with timestamp, price_val, l1_norm (and prod_vec)."""
    vecs = vectors(spark, tables_dir, version)
    if with_vectors:
        lookup = vecs.select("word", "prod_vec", l1_norm("prod_vec").alias("l1_norm"))
        return enrich_events(parsed_lines(spark, tables_dir), lookup, VECTOR_LOOKUP_MAX_ROWS)
    return enrich_events(parsed_lines(spark, tables_dir), energy_lookup(vecs))


def enriched_history(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """History rows that match a vector, with timestamp, price_val and l1_norm."""
    return enrich_events(history(spark, tables_dir), norm_lookup(spark, tables_dir, version))
