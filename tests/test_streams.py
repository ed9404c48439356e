"""Scripted streams: late rows, restarts from checkpoints, retried Gold batches."""

import datetime as dt
import tempfile

import pytest

from clickscore.sources.lakehouse import Lakehouse, read_gold
from clickscore.streaming.job import ScoringModel, run_scoring_job
from clickscore.streaming.layers import GoldBatchWriter, drain_bronze
from clickscore.schemas import GOLD_LOG_SCHEMA, GOLD_SCHEMA
from tests.fixtures import body, write_landing_file, write_tables


def ev(key: str, hms: str, product: str | None = None) -> str:
    return body(f"2024-01-01 {hms} UTC", "view", product or "a", "1", key)


@pytest.fixture(scope="module")
def model(spark):
    # Products a and b have vectors; everything else is unknown.
    tables = write_tables(spark, vectors=[("a", [1.0]), ("b", [1.0])])
    return ScoringModel.from_tables(
        spark.read.parquet(f"{tables}/product_vectors.parquet"), spark.read.parquet(f"{tables}/model_coeffs.parquet")
    )


def log_counts(spark, lake):
    rows = read_gold(spark, lake.gold, with_batch_id=True).collect()
    out = {}
    for r in rows:
        out.setdefault(r["batch_id"], {})[(r["user_session"], r["window"]["start"].strftime("%H:%M"))] = r["depth"]
    return out


def test_late_rows_in_one_run(spark, model):
    landing = tempfile.mkdtemp(prefix="landing-")
    files = [
        [ev("a", "00:00:10")],
        [ev("a", "00:00:20"), ev("z", "00:30:00")],
        [ev("a", "00:00:30")],
        [ev("a", "00:00:40"), ev("b", "00:20:30"), ev("c", "00:19:30")],
    ]
    for k, lines in enumerate(files):
        write_landing_file(landing, f"f{k}.json", lines, 1_700_000_000 + 10 * k)
    lake = run_scoring_job(spark, landing, tempfile.mkdtemp(prefix="lake-"), model, max_files_per_trigger=1)
    assert log_counts(spark, lake) == {
        0: {("a", "00:00"): 1},
        1: {("a", "00:00"): 2, ("z", "00:30"): 1},
        2: {("a", "00:00"): 3},  # the late filter lags one batch
        3: {("b", "00:20"): 1},  # a@00:00:40 and c@00:19:30 are late
    }
    # Silver keeps late rows: the watermark filters Gold only.
    assert spark.read.parquet(lake.silver).count() == 7


def test_restart_after_every_file(spark, model):
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="lake-")
    files = [
        [ev("a", "00:00:10", "a")],
        [ev("a", "00:00:20", "a"), ev("z", "00:30:00", "z")],  # unknown product z still moves the watermark
        [ev("a", "00:00:30", "a"), ev("b", "00:20:30", "b"), ev("b", "00:19:30", "b")],
    ]
    for k, lines in enumerate(files):
        write_landing_file(landing, f"f{k}.json", lines, 1_700_000_000 + 10 * k)
        lake = run_scoring_job(spark, landing, root, model)
    latest = {}
    for batch_id, groups in sorted(log_counts(spark, lake).items()):
        latest.update(groups)
    assert latest == {("a", "00:00"): 2, ("b", "00:20"): 1}
    # Bronze holds every landing line exactly once across the restarts.
    assert spark.read.parquet(lake.bronze).count() == 6


def test_window_edge_against_watermark(spark, model):
    landing = tempfile.mkdtemp(prefix="landing-")
    files = [
        [ev("a", "00:30:30")],
        [ev("a", "00:30:31")],
        [ev("e", "00:20:10"), ev("f", "00:19:59")],
    ]
    for k, lines in enumerate(files):
        write_landing_file(landing, f"f{k}.json", lines, 1_700_000_000 + 10 * k)
    lake = run_scoring_job(spark, landing, tempfile.mkdtemp(prefix="lake-"), model, max_files_per_trigger=1)
    sessions = {r["user_session"] for r in read_gold(spark, lake.gold).collect()}
    assert "e" in sessions and "f" not in sessions


def test_retried_batch_replaces_its_rows(spark):
    target = tempfile.mkdtemp(prefix="gold-") + "/gold"
    writer = GoldBatchWriter(target)
    w = {"start": dt.datetime(2024, 1, 1), "end": dt.datetime(2024, 1, 1, 0, 1)}
    rows = [(w, "s1", 0.0, 1, 0.1, "LOW", "LOG_ONLY"), (w, "s2", 0.0, 1, 0.1, "LOW", "LOG_ONLY")]
    batch = spark.createDataFrame(rows, GOLD_SCHEMA)
    other = spark.createDataFrame([(w, "s3", 0.0, 1, 0.1, "LOW", "LOG_ONLY")], GOLD_SCHEMA)
    for batch_id, given in ((0, batch), (1, other), (1, batch)):
        writer(given, batch_id)
    writer(spark.createDataFrame([], GOLD_SCHEMA), 2)
    stored = read_gold(spark, target, with_batch_id=True)
    assert stored.count() == 4
    assert sorted((r["batch_id"], r["user_session"]) for r in stored.collect()) == [(b, s) for b in (0, 1) for s in ("s1", "s2")]


def test_many_batches_are_appended_by_one_job(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="gold-") + "/gold"
    w = {"start": dt.datetime(2024, 1, 1), "end": dt.datetime(2024, 1, 1, 0, 1)}
    log = spark.createDataFrame([(w, f"s{i}", 0.0, 1, 0.1, "LOW", "LOG_ONLY", i // 2) for i in range(8)], GOLD_LOG_SCHEMA)
    writer = GoldBatchWriter(target)
    monkeypatch.setattr(GoldBatchWriter, "__call__", None)
    writer.write_all(log)
    assert read_gold(spark, target, with_batch_id=True).exceptAll(log).count() == 0
    writer.write_all(log.where("batch_id IN (1, 2)"))
    stored = read_gold(spark, target, with_batch_id=True)
    assert stored.count() == 8 and stored.exceptAll(log).count() == 0


def test_malformed_line_is_one_null_bronze_row(spark, model):
    landing = tempfile.mkdtemp(prefix="landing-")
    # A cut-off line, made up for the test.
    write_landing_file(landing, "f0.json", ['{"event_time":"2024-01-01 00:00:01 UTC","product_id":12', ev("a", "00:00:02")],
                       1_700_000_000)
    lake = run_scoring_job(spark, landing, tempfile.mkdtemp(prefix="lake-"), model)
    bronze = spark.read.parquet(lake.bronze).collect()
    assert len(bronze) == 2
    assert sum(all(v is None for v in r) for r in bronze) == 1


def test_refuses_incomplete_model(spark):
    from clickscore.sources.models import ModelNotReady

    tables = write_tables(spark)
    with pytest.raises(ModelNotReady):
        ScoringModel.from_tables(
            spark.read.parquet(f"{tables}/product_vectors.parquet"),
            spark.read.parquet(f"{tables}/model_coeffs.parquet"),
            version="v3",
        )


def test_session_windows_are_emitted_once_closed(spark, model):
    from clickscore.operators.enrich import bounded_broadcast
    from clickscore.operators.windows import score_session_windows
    from clickscore.sources.lakehouse import Lakehouse
    from clickscore.sources.vectors import energy_lookup
    from clickscore.streaming.layers import start_bronze
    from clickscore.streaming.sessions import start_session_scores
    from clickscore.plans.inputs import enrich_events
    from clickscore.sources.landing import parse_landing_lines

    landing = tempfile.mkdtemp(prefix="landing-")
    files = [
        [ev("a", "00:00:10"), ev("a", "00:20:00"), ev("b", "00:05:00")],
        [ev("a", "00:55:00"), ev("b", "00:50:00")],
        [ev("z", "03:00:00")],  # moves the watermark past every earlier window
    ]
    for k, lines in enumerate(files):
        write_landing_file(landing, f"f{k}.json", lines, 1_700_000_000 + 10 * k)
    lake = Lakehouse(tempfile.mkdtemp(prefix="lake-"))
    start_bronze(spark, landing, lake, "available_now", 1).awaitTermination()
    lookup = bounded_broadcast(energy_lookup(model.vectors), 1000)
    start_session_scores(spark, lake, lookup, model.coefficients, max_files_per_trigger=1).awaitTermination()
    streamed = spark.read.parquet(f"{lake.root}/gold_sessions")
    got = {(r["user_session"], r["window"]["start"].strftime("%H:%M:%S"), r["depth"]) for r in streamed.collect()}
    assert got == {("a", "00:00:10", 2), ("a", "00:55:00", 1), ("b", "00:05:00", 1), ("b", "00:50:00", 1)}
    lines = spark.createDataFrame(
        [("f", i, b) for i, b in enumerate(line for f in files for line in f)], "file_name string, line_no int, body string"
    )
    batch = score_session_windows(enrich_events(parse_landing_lines(lines), energy_lookup(model.vectors)),
                                  model.coefficients)
    closed = batch.where("user_session <> 'z'")
    assert closed.exceptAll(streamed.select(*closed.columns)).count() == 0


def test_split_input_without_late_rows_equals_batch(spark):
    from clickscore.operators.reports import latest_versions
    from clickscore.plans import batch
    from tests.fixtures import GOLDEN_EVENTS

    tables = write_tables(spark)
    model = ScoringModel.from_tables(
        spark.read.parquet(f"{tables}/product_vectors.parquet"), spark.read.parquet(f"{tables}/model_coeffs.parquet")
    )
    landing = tempfile.mkdtemp(prefix="landing-")
    lines = [body(*e) for e in GOLDEN_EVENTS]
    for k, chunk in enumerate((lines[:4], lines[4:9], lines[9:])):
        write_landing_file(landing, f"f{k}.json", chunk, 1_700_000_000 + 10 * k)
    lake = run_scoring_job(spark, landing, tempfile.mkdtemp(prefix="lake-"), model, max_files_per_trigger=1)
    log = read_gold(spark, lake.gold, with_batch_id=True)
    assert log.select("batch_id").distinct().count() == 3
    latest = latest_versions(log).drop("batch_id")
    expected = batch.batch_intent_scoring(spark, tables)
    assert latest.exceptAll(expected.select(*latest.columns)).count() == 0
    assert expected.select(*latest.columns).exceptAll(latest).count() == 0


def test_many_small_files_are_looked_up_in_few_tasks(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    for i in range(70):
        write_landing_file(landing, f"f{i:02}.json", [ev(f"s{i}", "00:00:10")], 1_700_000_000 + i)
    lake = Lakehouse(tempfile.mkdtemp(prefix="lake-"))
    query = drain_bronze(spark, landing, lake)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(lake.bronze).count() == 70
