"""Schemas and fixed names shared by batch and streaming code."""

from pyspark.sql import types as T

# The five raw event fields the scoring stream keeps, in order.
RAW_EVENT_FIELDS = ("event_time", "event_type", "product_id", "price", "user_session")

# The nine event fields of an exported history line, in order (line_no aside).
HISTORY_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

RAW_EVENT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_EVENT_FIELDS])

HISTORY_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in HISTORY_FIELDS])

WINDOW_TYPE = T.StructType(
    [T.StructField("start", T.TimestampType(), True), T.StructField("end", T.TimestampType(), True)]
)

GOLD_FIELDS = (
    "window",
    "user_session",
    "cart_value",
    "depth",
    "intent_score",
    "intent_bucket",
    "next_best_action",
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("window", WINDOW_TYPE, True),
        T.StructField("user_session", T.StringType(), True),
        T.StructField("cart_value", T.DoubleType(), True),
        T.StructField("depth", T.LongType(), True),
        T.StructField("intent_score", T.DoubleType(), True),
        T.StructField("intent_bucket", T.StringType(), True),
        T.StructField("next_best_action", T.StringType(), True),
    ]
)

# Gold as stored: the scored rows plus the micro-batch that wrote them.
GOLD_LOG_SCHEMA = T.StructType(list(GOLD_SCHEMA.fields) + [T.StructField("batch_id", T.LongType(), True)])

SILVER_SCHEMA = T.StructType(
    list(RAW_EVENT_SCHEMA.fields)
    + [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("price_val", T.FloatType(), True),
        T.StructField("prod_vec", T.ArrayType(T.DoubleType()), True),
    ]
)

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), True),
        T.StructField("energy_w", T.DoubleType(), True),
        T.StructField("cart_price_w", T.DoubleType(), True),
        T.StructField("intercept", T.DoubleType(), True),
    ]
)

VECTOR_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType(), True), T.StructField("vector", T.ArrayType(T.DoubleType()), True)]
)
