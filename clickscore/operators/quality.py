"""Data-quality accounting for the landing folder.

* ``landing_type_drift``: files whose writer turned product ids into floats or
  prices into text. Either breaks the exact-text vector join without an error.
* ``dropped_event_accounting``: why each landing line did or did not reach Gold.
* ``late_lines``: lines the event-time watermark keeps out of Gold when every
  landing file is its own micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.functions.events import parse_event_time
from clickscore.operators.enrich import attach_vectors
from clickscore.operators.ordered import ordered_scan
from clickscore.sources.landing import parse_landing_lines, type_drift_flags

# Reasons a landing line does not reach Gold, in the order they are tested.
DROP_REASONS = ("malformed", "bad_time", "null_product", "unknown_product", "scored")


def landing_type_drift(lines: DataFrame) -> DataFrame:
    """Per landing file: lines, malformed lines, float-written product ids, text prices."""
    flags = type_drift_flags("body")
    parsed = parse_landing_lines(lines, keep=("file_name", "line_no", "body"), with_malformed=True)
    valid = ~F.col("malformed")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("malformed"), F.lit(1))).alias("malformed"),
        F.count(F.when(valid & flags["float_product_id"], F.lit(1))).alias("float_product_ids"),
        F.count(F.when(valid & flags["text_price"], F.lit(1))).alias("text_prices"),
    )


def _known_words(lookup: DataFrame) -> DataFrame:
    return lookup.select("word", F.lit(True).alias("_known"))


def dropped_event_accounting(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """(reason, lines) for all five reasons, each line counted under its first reason.

    One aggregation produces a single row of five counts, which ``stack``
    turns into five rows, so every reason is present even when its count is 0.
    """
    parsed = parse_landing_lines(lines, with_malformed=True)
    joined = attach_vectors(parsed, _known_words(lookup), how="left")
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(parse_event_time("event_time").isNull(), F.lit("bad_time"))
        .when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
        .otherwise(F.lit("scored"))
    )
    counts = joined.select(reason.alias("reason")).agg(
        *[F.count(F.when(F.col("reason") == F.lit(r), F.lit(1))).alias(r) for r in DROP_REASONS]
    )
    pairs = ", ".join(f"'{r}', `{r}`" for r in DROP_REASONS)
    return counts.select(F.expr(f"stack({len(DROP_REASONS)}, {pairs}) as (reason, lines)"))


def late_lines(lines: DataFrame, lookup: DataFrame, delay: str = "10 minutes", duration: str = "1 minute",
               batch_lag: int = 2) -> DataFrame:
    """Lines the watermark drops from Gold when file k (in name order) is micro-batch k.

    W(k) is the latest parsed time among rows with a product id in files
    0..k−batch_lag; the late filter of batch k uses W(k) − delay, and a line is
    late when its window ends at or before it. With one file per micro-batch a
    watermark becomes effective two batches after the data that raised it
    (``batch_lag=2``); after a restart per file it is one (``batch_lag=1``).
    Only lines that would reach Gold (parsed time, known product) are returned.
    """
    parsed = parse_landing_lines(lines).withColumn("ts", parse_event_time("event_time"))
    files = parsed.groupBy("file_name").agg(
        F.max(F.when(F.col("product_id").isNotNull(), F.col("ts"))).alias("_file_max")
    )
    scanned = ordered_scan(files, ["file_name"], "_file_max", index_col="_k", running_max_col="_through_max")
    marks = scanned.select(
        (F.col("_k") + F.lit(batch_lag)).alias("_k"),
        (F.col("_through_max") - F.expr(f"INTERVAL {delay}")).alias("watermark"),
    )
    per_file = scanned.select("file_name", "_k").join(marks, "_k").select("file_name", "watermark")
    reaching = attach_vectors(parsed.where(F.col("ts").isNotNull()), lookup.select("word"), how="inner")
    # One row per landing file: far smaller than the lines, but it grows with
    # them, so it is joined by key rather than broadcast.
    with_mark = reaching.join(per_file, "file_name")
    window_end = F.window("ts", duration).getField("end")
    return with_mark.select(
        "file_name", "line_no", "user_session", "ts", window_end.alias("window_end"), "watermark"
    ).where(F.col("window_end") <= F.col("watermark"))


# Candidate watermark delays, in minutes, for the landing-delay report.
WATERMARK_DELAYS = (1, 5, 10, 20, 30, 60, 120, 180)


def landing_time(file_name: str = "file_name"):
    """Landing instant from a file name 'events_<epoch ms>_n<NN>.json'; null otherwise."""
    millis = F.regexp_extract(F.col(file_name), r"^events_(\d+)_", 1)
    return F.when(millis != F.lit(""), F.timestamp_millis(millis.cast("long")))


def watermark_coverage(lines: DataFrame, delays_minutes=WATERMARK_DELAYS) -> DataFrame:
    """(delay_minutes, lines, late_lines, late_share) for each candidate watermark delay.

    A line counts when both its event time and its file's landing time are
    known; it is late for a delay when it landed more than that long after its
    event time. One aggregation computes every delay.
    """
    parsed = parse_landing_lines(lines).select(
        ((F.unix_micros(landing_time()) - F.unix_micros(parse_event_time("event_time"))) / F.lit(1e6)).alias("lag_s")
    ).where(F.col("lag_s").isNotNull())
    counts = parsed.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.col("lag_s") > F.lit(60.0 * d), F.lit(1))).alias(f"d{d}") for d in delays_minutes],
    )
    pairs = ", ".join(f"{int(d)}, `d{d}`" for d in delays_minutes)
    stacked = counts.select("n", F.expr(f"stack({len(delays_minutes)}, {pairs}) as (delay_minutes, late_lines)"))
    return stacked.select(
        F.col("delay_minutes").cast("int"),
        F.col("n").alias("lines"),
        F.col("late_lines").cast("long"),
        (F.col("late_lines") / F.col("n")).alias("late_share"),
    )
