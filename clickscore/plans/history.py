"""Queries over the exported event history: cleaning steps and training features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscore.functions.events import action_weight as weight_of
from clickscore.functions.events import clean_price as clean_price_of
from clickscore.functions.events import parse_event_time as parse_time_of
from clickscore.operators import sessions
from clickscore.operators.enrich import VECTOR_LOOKUP_MAX_ROWS
from clickscore.operators.enrich import attach_vectors as join_vectors
from clickscore.plans import inputs
from clickscore.sources.history import raw_projection as project_raw

RAW_SIX = ("line_no", "event_time", "event_type", "product_id", "price", "user_session")


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history as exported: line_no plus nine text fields, unchanged."""
    return inputs.history(spark, tables_dir)


def raw_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five raw fields the scoring stream uses."""
    return project_raw(inputs.history(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, event_time, ts): the parsed instant, or null for any other text."""
    return inputs.history(spark, tables_dir).select("line_no", "event_time", parse_time_of("event_time").alias("ts"))


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, price, price_val): the price as a 32-bit float, 0.0 when unusable."""
    return inputs.history(spark, tables_dir).select("line_no", "price", clean_price_of("price").alias("price_val"))


def require_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with a product id, all columns unchanged."""
    return sessions.require_product(inputs.history(spark, tables_dir))


def exclude_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with a product that may feed training features."""
    return sessions.exclude_purchases(sessions.require_product(inputs.history(spark, tables_dir))).select(*RAW_SIX)


def action_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, event_type, action_weight): 5.0 for exact 'cart', 1.0 otherwise."""
    return inputs.history(spark, tables_dir).select("line_no", "event_type", weight_of("event_type").alias("action_weight"))


def attach_vectors(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """History rows joined to their product's vector (exact text match)."""
    events = sessions.require_product(inputs.history(spark, tables_dir))
    lookup = inputs.vectors(spark, tables_dir, version).withColumnRenamed("prod_vec", "vector")
    joined = join_vectors(events, lookup, max_broadcast_rows=VECTOR_LOOKUP_MAX_ROWS)
    return joined.select("line_no", "user_session", "event_type", "product_id", "price", "vector")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.clean_history(inputs.history(spark, tables_dir))


def _enriched_clean(spark: SparkSession, tables_dir: str, version: str) -> DataFrame:
    return join_vectors(_clean(spark, tables_dir), inputs.norm_lookup(spark, tables_dir, version))


def session_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_session, sentence, product_seq): time-ordered product ids per session.

    Sessions longer than 1,000 products continue in further sentences
    (sentence 0, 1, ...), which is also how skip-gram training splits them.
    """
    return sessions.session_sentences(_clean(spark, tables_dir))


def session_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_session, label) over rows with a product."""
    return sessions.session_labels(_clean(spark, tables_dir))


def session_energy(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(user_session, weighted_energy) over non-purchase rows with a vector."""
    return sessions.session_energy(_enriched_clean(spark, tables_dir, version))


def session_cart_value(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(user_session, cart_price_sum) over non-purchase rows with a vector."""
    return sessions.session_cart_value(_enriched_clean(spark, tables_dir, version))


def training_set(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """(user_session, weighted_energy, cart_price_sum, label) for the intent model."""
    return sessions.training_set(_clean(spark, tables_dir), inputs.norm_lookup(spark, tables_dir, version))


def feature_vector(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """The training set plus features = [weighted_energy, cart_price_sum]."""
    return sessions.feature_vector(training_set(spark, tables_dir, version))


def running_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, user_session, seq_len): how much of its session's sequence each row has seen.

    seq_len counts the session's rows at or before the row's time, same-time
    peers included; the products are the first seq_len of the session's
    sequence.
    """
    return sessions.running_sequence_length(_clean(spark, tables_dir)).select("line_no", "user_session", "seq_len")


def embedding_vocabulary(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """(word, occurrences) for product ids on at least two history rows."""
    return sessions.embedding_vocabulary(inputs.history(spark, tables_dir), min_count)


def strict_prepurchase_features(spark: SparkSession, tables_dir: str, version: str = "v1") -> DataFrame:
    """Training set whose features use only events before the session's first purchase."""
    return sessions.strict_prepurchase_training_set(
        _clean(spark, tables_dir), inputs.norm_lookup(spark, tables_dir, version)
    )

