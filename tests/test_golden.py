"""The golden fixture: 13 events covering nulls, bad text, unknown products and a window edge."""

import datetime as dt
import tempfile

import pytest

from clickscore.operators.reports import audit_reports
from clickscore.plans import batch, gold, history, landing
from clickscore.sources.lakehouse import read_gold
from clickscore.streaming.job import ScoringModel, run_scoring_job
from tests.fixtures import write_landing_file, write_tables

M0 = dt.datetime(2024, 1, 1, 0, 0)
M1 = dt.datetime(2024, 1, 1, 0, 1)
M2 = dt.datetime(2024, 1, 1, 0, 2)

# (window start, session, depth, cart_value, score, bucket, action)
EXPECTED_GOLD = {
    (M0, "s1", 4, 200.0, 0.4502, "MEDIUM", "EMAIL_NUDGE"),
    (M1, "s1", 1, 0.0, 0.0522, "LOW", "LOG_ONLY"),
    (M0, "s2", 1, 400.0, 0.8176, "HIGH", "PUSH_DISCOUNT"),
    (M0, "s3", 2, 0.0, 0.0911, "LOW", "LOG_ONLY"),
    (M0, "s4", 1, 0.0, 0.0522, "LOW", "LOG_ONLY"),
    (M0, None, 1, 0.0, 0.0522, "LOW", "LOG_ONLY"),
}


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark)


def gold_set(df):
    return {
        (r["window"]["start"], r["user_session"], r["depth"], r["cart_value"], r["intent_score"],
         r["intent_bucket"], r["next_best_action"])
        for r in df.collect()
    }


def test_batch_scoring_of_history(spark, tables):
    assert gold_set(batch.batch_intent_scoring(spark, tables)) == EXPECTED_GOLD


def test_batch_scoring_of_landing_lines(spark, tables):
    assert gold_set(landing.score_landing(spark, tables)) == EXPECTED_GOLD


def test_window_edge_and_energy(spark, tables):
    energy = {(r["window"]["start"], r["user_session"]): r["weighted_energy"]
              for r in landing.window_energy(spark, tables).collect()}
    assert energy == {(M0, "s1"): 36.0, (M1, "s1"): 2.0, (M0, "s2"): 50.0, (M0, "s3"): 14.0,
                      (M0, "s4"): 2.0, (M0, None): 2.0}
    windows = {r["line_no"]: r["window"] for r in landing.tumbling_window(spark, tables).collect()}
    assert windows[5]["start"] == M1 and windows[5]["end"] == M2
    assert 9 not in windows


def test_stream_layers(spark, tables):
    landing_dir = tempfile.mkdtemp(prefix="landing-")
    lines = [r["body"] for r in spark.read.parquet(f"{tables}/landing_lines.parquet").orderBy("line_no").collect()]
    write_landing_file(landing_dir, "events_0.json", lines, 1_700_000_000)
    model = ScoringModel.from_tables(
        spark.read.parquet(f"{tables}/product_vectors.parquet"), spark.read.parquet(f"{tables}/model_coeffs.parquet")
    )
    lake = run_scoring_job(spark, landing_dir, tempfile.mkdtemp(prefix="lake-"), model)
    assert spark.read.parquet(lake.bronze).count() == 13
    silver = spark.read.parquet(lake.silver)
    assert silver.count() == 11
    assert silver.where("timestamp IS NULL").count() == 1
    assert gold_set(read_gold(spark, lake.gold)) == EXPECTED_GOLD


def test_reports(spark, tables):
    buckets = {r["intent_bucket"]: r["count"] for r in gold.bucket_distribution(spark, tables).collect()}
    assert buckets == {"LOW": 4, "MEDIUM": 1, "HIGH": 1}
    leads = gold.top_leads(spark, tables).collect()
    assert [(r["rank"], r["user_session"]) for r in leads] == [(1, "s2")]
    depth = {r["depth"]: r["avg_score"] for r in gold.score_by_depth(spark, tables).collect()}
    assert depth == {1: 0.2436, 2: 0.0911, 4: 0.4502}
    audit = audit_reports(gold.gold_for_landing(spark, tables)).collect()
    assert {r["report"] for r in audit} == {"bucket_distribution", "top_leads", "score_by_depth"}
    assert [r["item"] for r in sorted(audit, key=lambda r: r["rank"]) if r["report"] == "bucket_distribution"] == [
        "LOW", "HIGH", "MEDIUM"]


def test_training_rows(spark, tables):
    rows = {r["user_session"]: (r["weighted_energy"], r["cart_price_sum"], r["label"])
            for r in history.training_set(spark, tables).collect()}
    assert rows == {"s1": (34.0, 200.0, 1), "s2": (50.0, 400.0, 0), "s3": (14.0, 0.0, 0)}
    labels = {r["user_session"]: r["label"] for r in history.session_labels(spark, tables).collect()}
    assert labels == {"s1": 1, "s2": 0, "s3": 0, "s4": 1, None: 0}


def test_running_sequence_counts_peers(spark, tables):
    seen = {r["line_no"]: r["seq_len"] for r in history.running_sequence(spark, tables).collect()}
    # s3: the bad-time row sorts first; s1 grows one product per row.
    assert seen[9] == 1 and seen[8] == 2 and seen[11] == 3
    assert [seen[i] for i in (1, 2, 3, 4, 5)] == [1, 2, 3, 4, 5]
    assert 10 not in seen


def test_strict_prepurchase_features(spark, tables):
    rows = {r["user_session"]: (r["weighted_energy"], r["cart_price_sum"], r["label"])
            for r in history.strict_prepurchase_features(spark, tables).collect()}
    # s1 keeps only the view and the cart before its purchase at 00:00:40.
    assert rows == {"s1": (22.0, 200.0, 1), "s2": (50.0, 400.0, 0), "s3": (14.0, 0.0, 0)}


def test_dropped_event_accounting(spark, tables):
    reasons = {r["reason"]: r["lines"] for r in landing.dropped_event_accounting(spark, tables).collect()}
    assert reasons == {"malformed": 0, "bad_time": 1, "null_product": 1, "unknown_product": 1, "scored": 10}
