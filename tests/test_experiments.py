"""Learning from outcomes, A/B tests and drift, on small rows and against plain computations."""

import datetime as dt
import hashlib
import math
import random

import numpy as np
import pytest

from clickscore.operators.drift import drift_by_day
from clickscore.operators.experiments import compare_interventions
from clickscore.operators.outcomes import outcome_examples
from clickscore.operators import sessions
from clickscore.sources.models import Coefficients, published_version

EVENT = "event_time string, event_type string, product_id string, price string, user_session string"


def clean(spark, rows):
    """Events made up for the test: (minute past 10, type, session), all of product p at price 10."""
    events = [(m and f"2025-03-29 10:{m:02d}:00 UTC", kind, "p", "10", s) for m, kind, s in rows]
    return sessions.clean_history(spark.createDataFrame(events, EVENT))


def test_windows_after_the_first_purchase_are_no_examples(spark):
    rows = [(1, "view", "a"), (5, "cart", "a"), (6, "purchase", "a"), (6, "view", "a"), (7, "purchase", "a"),
            (1, "view", "b"), (None, "purchase", "b"), (1, "view", None)]
    lookup = spark.createDataFrame([("p", 2.0)], "word string, l1_norm double")
    found = outcome_examples(clean(spark, rows), lookup).collect()
    assert sorted((r["user_session"], r["window"]["start"].minute, r["weighted_energy"], r["cart_price_sum"], r["label"])
                  for r in found) == [("a", 1, 2.0, 0.0, 1), ("a", 5, 10.0, 10.0, 1), ("b", 1, 2.0, 0.0, 0)]


def test_sides_are_compared_by_hand(spark):
    keys = {"A": [], "B": []}
    for i in range(40):
        keys["A" if hashlib.md5(f"s{i}".encode()).hexdigest()[0] < "8" else "B"].append(f"s{i}")
    a, b = keys["A"][:4], keys["B"][:2]
    rows = [(1, "view", s) for s in a + b] + [(2, "purchase", a[0]), (3, "cart", a[1]), (None, "purchase", b[0]),
                                            (2, "purchase", b[1]), (2, "purchase", keys["A"][5]), (2, "view", None)]
    norms = spark.createDataFrame([("p", "A", 1.0), ("p", "B", 2.0)], "word string, side string, l1_norm double")
    # A is HIGH from energy 5 on, B is MEDIUM from energy 2 on.
    models = {"A": Coefficients("x", 1.0, 0.0, -4.0), "B": Coefficients("y", 0.1, 0.0, -0.2)}
    found = {r["strategy"]: tuple(r)[1:] for r in compare_interventions(clean(spark, rows), norms, models).collect()}
    z = (1 - 0.25) / math.sqrt(0.5 * 0.5 * (1 / 4 + 1 / 2))
    assert found["A"] == pytest.approx((4, 1, 0, 1, 0.25, z))
    assert found["B"] == pytest.approx((2, 0, 2, 2, 1.0, z))
    only = compare_interventions(clean(spark, [(1, "view", a[0])]), norms, models).collect()
    assert [tuple(r) for r in only] == [("A", 1, 0, 0, 0, 0.0, None)]


def test_distance_equals_a_plain_comparison(spark):
    rng = random.Random(4)
    days = [dt.date(2025, 4, d) for d in (1, 2, 3)]
    known = [float(rng.randint(0, 12)) for _ in range(150)]
    live = {d: [float(rng.randint(i, 12 + 3 * i)) for _ in range(1 + 40 * i)] for i, d in enumerate(days)}
    schema = "day date, feature string, value double"
    found = drift_by_day(
        spark.createDataFrame([(days[0], f, v) for v in known for f in ("x", "y")], schema),
        spark.createDataFrame([(d, f, v) for d, values in live.items() for v in values for f in ("x", "y")], schema), 0.2,
    ).collect()
    assert len(found) == 6
    for r in found:
        values = live[r["day"]]
        far = max(abs(sum(v <= x for v in values) / len(values) - sum(v <= x for v in known) / len(known))
                  for x in known + values)
        assert r["distance"] == pytest.approx(far) and r["drift"] == (far > 0.2)
        assert r["mean"] == pytest.approx(np.mean(values)) and (r["spread"] is None) == (len(values) == 1)
