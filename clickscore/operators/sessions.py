"""Session-level features of the event history for training.

A session is an opaque key supplied with each event (never derived from time
gaps); the null session is one group. Features cover a session's
non-purchase events that have a product vector; the label says whether the
session holds a purchase. Everything here aggregates with partial
(map-side) aggregation, so a bot session holding a large share of all rows is
reduced inside every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickscore.functions.events import action_weight, cart_price, clean_price, is_purchase, parse_event_time
from clickscore.operators.enrich import attach_vectors
from clickscore.operators.ordered import positions_within

SESSION = "user_session"
MAX_SENTENCE_LENGTH = 1000


def require_product(events: DataFrame) -> DataFrame:
    """Rows whose product_id is not null; any non-null text is kept as written."""
    return events.where(F.col("product_id").isNotNull())


def exclude_purchases(events: DataFrame) -> DataFrame:
    """Leakage guard: drop purchase rows and rows with a null type.

    Matching is exact, so 'PURCHASE' is kept; events after a purchase stay.
    """
    return events.where(feature_row())


def feature_row(event_type: str = "event_type") -> Column:
    """True for rows that may feed training features (typed, not a purchase)."""
    et = F.col(event_type)
    return et.isNotNull() & (et != F.lit("purchase"))


def clean_history(history: DataFrame) -> DataFrame:
    """History rows with a product, plus ``ts`` (parsed time) and ``price_val``."""
    return require_product(history).select(
        "*", parse_event_time("event_time").alias("ts"), clean_price("price").alias("price_val")
    )


def energy_sum(condition: Column | None = None) -> Column:
    """Σ weight × L1 norm, optionally over rows meeting ``condition``."""
    term = F.col("l1_norm") * action_weight("event_type")
    return F.sum(term if condition is None else F.when(condition, term))


def cart_sum(condition: Column | None = None) -> Column:
    """Σ cart prices (as double), optionally over rows meeting ``condition``."""
    term = cart_price("event_type", "price_val")
    return F.sum(term if condition is None else F.when(condition, term))


def session_labels(events: DataFrame) -> DataFrame:
    """(user_session, label): 1 when any row is exactly 'purchase', else 0."""
    return events.groupBy(SESSION).agg(
        F.max(F.when(is_purchase("event_type"), F.lit(1)).otherwise(F.lit(0))).cast("int").alias("label")
    )


def session_energy(enriched: DataFrame) -> DataFrame:
    """(user_session, weighted_energy) over enriched non-purchase rows with ``l1_norm``."""
    return exclude_purchases(enriched).groupBy(SESSION).agg(energy_sum().alias("weighted_energy"))


def session_cart_value(enriched: DataFrame) -> DataFrame:
    """(user_session, cart_price_sum) over enriched non-purchase rows with ``price_val``."""
    return exclude_purchases(enriched).groupBy(SESSION).agg(cart_sum().alias("cart_price_sum"))


def training_set(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """(user_session, weighted_energy, cart_price_sum, label) in one aggregation.

    Labels use every row with a product; features use the non-purchase rows
    with a vector. A session appears when its key is not null and at least one
    row feeds its features, which is what joining the feature and label tables
    on the session key gives, without the join.
    """
    joined = attach_vectors(clean, lookup, how="left")
    feeds = F.col("l1_norm").isNotNull() & feature_row()
    agg = joined.groupBy(SESSION).agg(
        energy_sum(feeds).alias("weighted_energy"),
        cart_sum(feeds).alias("cart_price_sum"),
        F.max(F.when(is_purchase("event_type"), F.lit(1)).otherwise(F.lit(0))).cast("int").alias("label"),
        F.count(F.when(feeds, F.lit(1))).alias("_feature_rows"),
    )
    return agg.where(F.col(SESSION).isNotNull() & (F.col("_feature_rows") > 0)).drop("_feature_rows")


def strict_prepurchase_training_set(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Training set whose features use only events before the first purchase.

    In a session with a timed purchase, only rows with a time strictly before
    the earliest such purchase count; other sessions keep all non-purchase
    rows. Labels are unchanged. Rows are first reduced to one per (session,
    instant), so finding each session's first purchase sorts at most one row
    per instant of a session, however many events a busy session holds, and
    no raw row is joined back on the session key.
    """
    joined = attach_vectors(clean, lookup, how="left")
    feeds = F.col("l1_norm").isNotNull() & feature_row()
    per_instant = joined.groupBy(SESSION, F.col("ts").alias("_ts")).agg(
        energy_sum(feeds).alias("_energy"),
        cart_sum(feeds).alias("_cart"),
        F.count(F.when(feeds, F.lit(1))).alias("_feeds"),
        F.max(F.when(is_purchase("event_type"), F.lit(1)).otherwise(F.lit(0))).alias("_bought"),
    )
    whole_session = Window.partitionBy(SESSION)
    timed_purchase = F.when((F.col("_bought") == 1) & F.col("_ts").isNotNull(), F.col("_ts"))
    marked = per_instant.select(
        "*",
        F.min(timed_purchase).over(whole_session).alias("_first_purchase"),
        F.max("_bought").over(whole_session).alias("_label"),
    )
    before = F.col("_first_purchase").isNull() | (
        F.col("_ts").isNotNull() & (F.col("_ts") < F.col("_first_purchase"))
    )
    agg = marked.where(before).groupBy(SESSION).agg(
        F.sum("_energy").alias("weighted_energy"),
        F.sum("_cart").alias("cart_price_sum"),
        F.max("_label").cast("int").alias("label"),
        F.sum("_feeds").alias("_feature_rows"),
    )
    return agg.where(F.col(SESSION).isNotNull() & (F.col("_feature_rows") > 0)).drop("_feature_rows")


def feature_vector(training: DataFrame) -> DataFrame:
    """Adds ``features`` = [weighted_energy, cart_price_sum]; energy pairs with energy_w."""
    return training.withColumn(
        "features", F.array(F.col("weighted_energy").cast("double"), F.col("cart_price_sum").cast("double"))
    )


def sequence_positions(events: DataFrame, ts: str = "ts", order_col: str = "line_no") -> DataFrame:
    """Adds ``seq_pos``: the 0-based place of each row in its session's sequence.

    Sequences order by time (null first), then by ``order_col``; see
    ``operators.ordered.positions_within`` for why this stays balanced when
    one session holds most rows.
    """
    return positions_within(events, [SESSION], ts, [order_col]).withColumn("seq_pos", F.col("_pos"))


def session_sentences(events: DataFrame, ts: str = "ts", order_col: str = "line_no",
                      max_length: int = MAX_SENTENCE_LENGTH) -> DataFrame:
    """Each session's time-ordered product ids as sentences of at most ``max_length``.

    Returns (user_session, sentence, product_seq): sentence k holds positions
    [k·max_length, (k+1)·max_length) of the session's full sequence, so the
    sentences of a session, concatenated in order, give its whole list
    (repeats and purchases included). Skip-gram training splits longer
    sentences at the same length, so this is exactly its input, and no row or
    task ever holds more than ``max_length`` products of one session.
    """
    pos = sequence_positions(events, ts, order_col)
    chunked = pos.withColumn("sentence", (F.col("seq_pos") / F.lit(max_length)).cast("int"))
    grouped = chunked.groupBy(SESSION, "sentence").agg(
        F.sort_array(F.collect_list(F.struct(F.col("seq_pos"), F.col("product_id")))).alias("_items")
    )
    return grouped.select(SESSION, "sentence", F.transform("_items", lambda x: x["product_id"]).alias("product_seq"))


def running_sequence_length(events: DataFrame, ts: str = "ts") -> DataFrame:
    """Per row, the length of the session prefix it has seen (same-time peers included).

    The products seen so far are the first ``seq_len`` items of the session's
    sequence (see ``session_sentences``). Materialising each row's list would
    grow with the square of the session length, so the prefix is given by
    its length. Returns the input columns plus ``seq_len``.
    """
    through = positions_within(events, [SESSION], ts, ["line_no"])
    return through.withColumn("seq_len", F.col("_through").cast("long"))


def embedding_vocabulary(events: DataFrame, min_count: int = 2) -> DataFrame:
    """(word, occurrences) for product ids on at least ``min_count`` rows (exact text)."""
    return (
        require_product(events)
        .groupBy(F.col("product_id").alias("word"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= F.lit(min_count))
    )
