"""Small hand-built inputs with known answers, written as a folder of tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import SparkSession

HISTORY_COLUMNS = (
    "line_no bigint, event_time string, event_type string, product_id string, category_id string, "
    "category_code string, brand string, price string, user_id string, user_session string"
)


def t(hms: str) -> str:
    return f"2024-01-01 {hms} UTC"


# The golden events: (time, type, product, price, session). Made up for the tests.
GOLDEN_EVENTS = [
    (t("00:00:05"), "view", "p1", "10", "s1"),
    (t("00:00:20"), "cart", "p2", "200", "s1"),
    (t("00:00:40"), "purchase", "p2", "200", "s1"),
    (t("00:00:59"), "view", "p3", "50", "s1"),
    (t("00:01:00"), "view", "p1", "10", "s1"),
    (t("00:00:10"), "cart", "p3", "400", "s2"),
    (t("00:00:11"), "view", "p9", "5", "s2"),
    (t("00:00:30"), "cart", "p1", "abc", "s3"),
    ("bad", "view", "p2", "20", "s3"),
    (t("00:00:31"), "view", None, "1", "s3"),
    (t("00:00:32"), None, "p2", "20", "s3"),
    (t("00:00:15"), "purchase", "p1", "10", "s4"),
    (t("00:00:16"), "view", "p1", "10", None),
]

GOLDEN_VECTORS = [("p1", [1.0, -1.0]), ("p2", [0.5, -3.5]), ("p3", [-6.0, 4.0])]

# Stored coefficients whose energy weight is below the demo floor, so the demo
# profile scores with intercept -3, cart weight 0.005 and energy weight 0.05.
GOLDEN_COEFFS = [("v1", 0.001, 0.001, -1.0), ("v3", 0.06, None, -3.0)]


def body(event_time, event_type, product_id, price, session) -> str:
    fields = {"event_time": event_time, "event_type": event_type, "product_id": product_id,
              "price": price, "user_session": session}
    return json.dumps({k: v for k, v in fields.items() if v is not None})


def write_tables(spark: SparkSession, events=GOLDEN_EVENTS, vectors=GOLDEN_VECTORS, coeffs=GOLDEN_COEFFS,
                 bodies=None, file_name: str = "events_1704067200000_n00.json") -> str:
    """Write event_history, landing_lines, product_vectors and model_coeffs to a new folder."""
    root = tempfile.mkdtemp(prefix="clickscore-fixture-")
    history = [(i + 1, e[0], e[1], e[2], "1", "cat", "brand", e[3], "u", e[4]) for i, e in enumerate(events)]
    spark.createDataFrame(history, HISTORY_COLUMNS).coalesce(1).write.parquet(f"{root}/event_history.parquet")
    lines = bodies if bodies is not None else [body(*e) for e in events]
    spark.createDataFrame(
        [(file_name, i + 1, b) for i, b in enumerate(lines)], "file_name string, line_no int, body string"
    ).coalesce(1).write.parquet(f"{root}/landing_lines.parquet")
    spark.createDataFrame(
        [(w, "v1", v) for w, v in vectors], "word string, version string, vector array<double>"
    ).coalesce(1).write.parquet(f"{root}/product_vectors.parquet")
    trained = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame(
        [c + (trained,) for c in coeffs],
        "version string, energy_w double, cart_price_w double, intercept double, trained_at timestamp",
    ).coalesce(1).write.parquet(f"{root}/model_coeffs.parquet")
    return root


def write_landing_file(folder: str, name: str, lines: list[str], mtime_s: int) -> str:
    """One landing file with the given lines and modification time (files are taken oldest first)."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime_s, mtime_s))
    return path
