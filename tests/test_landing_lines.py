"""Landing lines are judged strictly, on lines made up for the test."""

from clickscore.operators.quality import landing_type_drift
from clickscore.sources.landing import parse_landing_lines, read_landing_stream

EVENT = '{"event_time": "t", "product_id": 2000123.0, "price": "5"}'
# (line, valid JSON, an event's fields are read, product id with a point, price as text)
LINES = [
    (EVENT, True, True, True, True),
    (f"  {EVENT} ", True, True, True, True),
    (EVENT + " x", False, False, False, False),
    (EVENT + EVENT, False, False, False, False),
    (EVENT + "]", False, False, False, False),
    (EVENT + ", 2] x", False, False, False, False),
    (EVENT[:-3], False, False, False, False),
    ("", False, False, False, False),
    ("   ", False, False, False, False),
    ("5", True, False, False, False),
    ("null", True, False, False, False),
    (f"[{EVENT}]", True, False, False, False),
    ('{"event_time": "t", "product_id": "2000123.0", "price": 5.5, "old": {"product_id": 1.0, "price": "5"}}', True, True, False, False),
    ('{"event_time": "t", "product_id": 2e6, "price": null}', True, True, True, False),
    ('{"event_time": "t", "product_id": 2000123}', True, True, False, False),
]


def test_lines_in_a_table(spark):
    rows = [(f"{i:02d}", 1, line[0]) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, body string")
    parsed = parse_landing_lines(lines, with_malformed=True).orderBy("file_name").collect()
    assert [(not r.malformed, r.event_time == "t") for r in parsed] == [line[1:3] for line in LINES]
    drift = landing_type_drift(lines).orderBy("file_name").collect()
    assert [(r.malformed, r.float_product_ids, r.text_prices) for r in drift] == [
        (int(not valid), int(point), int(text)) for _, valid, _, point, text in LINES
    ]
    assert parsed[0].product_id == "2000123.0"


def test_lines_in_a_stream(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.json").write_text("\n".join(line[0] for line in LINES) + "\n")
    stream = read_landing_stream(spark, str(tmp_path / "landing")).writeStream.format("parquet")
    stream.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "out"))
    assert found.count() == len(LINES) and found.where("event_time = 't'").count() == sum(line[2] for line in LINES)
