"""Edge values of the column functions."""

import datetime as dt

from pyspark.sql import functions as F

from clickscore.functions import (
    action_weight,
    clean_price,
    intent_bucket,
    intent_score,
    l1_norm,
    next_best_action,
    parse_event_time,
)
from clickscore.sources.landing import parse_landing_lines


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_event_time(spark):
    values = ["2024-01-01 00:00:01 UTC", "nan", "2024-01-01 00:00:01", "2024-01-01T00:00:01Z",
              "2024-01-01 00:00:01.5 UTC", "", None, "2024-02-30 00:00:00 UTC", "2024-01-01 00:00:01 PST"]
    got = one_col(spark, values, "s string", parse_event_time("s"))
    assert got[0] == dt.datetime(2024, 1, 1, 0, 0, 1)
    assert got[1:] == [None] * 8


def test_parse_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([("2024-01-01 00:00:01 UTC",)], "s string").select(
            F.unix_seconds(parse_event_time("s"))
        ).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1704067201


def test_clean_price(spark):
    values = ["abc", "", "NaN", None, "19.99", " 19.99 ", "-5", "12,50", "$19.99", "19.989999771118164"]
    got = one_col(spark, values, "s string", clean_price("s").cast("double"))
    assert got[:4] == [0.0, 0.0, 0.0, 0.0]
    assert got[4] == 19.989999771118164 and got[5] == got[4] and got[9] == got[4]
    assert got[6] == -5.0 and got[7] == 0.0 and got[8] == 0.0


def test_action_weight(spark):
    got = one_col(spark, ["cart", "CART", "cart ", "view", "purchase", None], "s string", action_weight("s"))
    assert got == [5.0, 1.0, 1.0, 1.0, 1.0, 1.0]


def test_l1_norm(spark):
    got = one_col(spark, [[0.5, -3.5], [-6.0, 4.0]], "v array<double>", l1_norm("v"))
    assert got == [4.0, 10.0]


def test_score_extremes_and_bounds(spark):
    assert one_col(spark, [-1000.0, 1000.0, 0.0], "x double", intent_score("x")) == [0.0, 1.0, 0.5]
    buckets = one_col(spark, [0.69994, 0.69995, 0.39995, None], "x double", intent_bucket(F.round("x", 4)))
    assert buckets == ["MEDIUM", "HIGH", "MEDIUM", "LOW"]
    actions = one_col(spark, ["HIGH", "MEDIUM", "LOW", None], "b string", next_best_action("b"))
    assert actions == ["PUSH_DISCOUNT", "EMAIL_NUDGE", "LOG_ONLY", "LOG_ONLY"]


def test_landing_numbers_keep_their_text(spark):
    # Lines made up for the test: an integer id, a float-written id, a cut-off line.
    lines = spark.createDataFrame(
        [("f", 1, '{"product_id": 123, "price": 58.3}'), ("f", 2, '{"product_id": 123.0, "price": "x\\u00e9"}'),
         ("f", 3, '{"product_id": 12')],
        "file_name string, line_no int, body string",
    )
    rows = parse_landing_lines(lines, with_malformed=True).orderBy("line_no").collect()
    assert [r["product_id"] for r in rows] == ["123", "123.0", None]
    assert [r["price"] for r in rows] == ["58.3", "xé", None]
    assert [r["malformed"] for r in rows] == [False, False, True]


def test_only_decimal_numbers_are_prices(spark):
    from clickscore.functions.events import clean_price

    texts = ["12.5", " -3 ", "1e2", ".5", "Infinity", "inf", "12d", "0x1p3", "1e400", "NaN", "1f", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", clean_price("t").alias("p"))
    assert [r.p for r in rows.orderBy("i").collect()] == [12.5, -3.0, 100.0, 0.5] + [0.0] * 9
