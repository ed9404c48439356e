"""A backlog is worked off in bounded steps, and a stopped job goes on where it was."""

import json
import os

import pytest

from clickscore.sources.lakehouse import Lakehouse, read_gold
from clickscore.sources.models import Coefficients
from clickscore.streaming import backlog
from clickscore.streaming.job import ScoringModel


def land(folder, number, times, product="p"):
    """A landing file made up for the test: one cart event per time."""
    path = folder / f"events_{number:02d}.json"
    path.write_text("".join(json.dumps({
        "event_time": f"2025-03-29 {t}:00 UTC", "event_type": "cart", "product_id": product, "price": 1, "user_session": "s",
    }) + "\n" for t in times))
    os.utime(path, (1_700_000_000 + number,) * 2)


@pytest.fixture
def model(spark):
    vectors = spark.createDataFrame([("p", [1.0, -1.0])], "word string, prod_vec array<double>")
    return ScoringModel(vectors, Coefficients("v1", 0.05, 0.005, -3.0))


FILES = [["10:00", "10:01"], ["10:02"], ["12:00"], ["12:01"], ["10:05"], ["12:02", "12:02"], ["11:00"], ["12:03"], ["11:01"]]


def catch_up(spark, landing, lake, model):
    report = backlog.catch_up(spark, str(landing), lake, model, max_files=2, state_partitions=2)
    return {r["batch_id"]: tuple(r)[1:6] for r in report.collect()}


def test_steps_are_bounded_and_late_rows_counted(spark, tmp_path, model):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, times in enumerate(FILES):
        land(landing, i, times)
    lake = Lakehouse(str(tmp_path / "lake"))
    # 12:00 in step 1 makes rows before 11:50 late from step 3 on.
    assert catch_up(spark, landing, lake, model) == {
        0: (2, 3, 3, 0, 3), 1: (2, 2, 2, 0, 2), 2: (2, 3, 3, 0, 2), 3: (2, 2, 2, 1, 1), 4: (1, 1, 1, 1, 0),
    }
    assert len(catch_up(spark, landing, lake, model)) == 5


def test_stopped_job_goes_on_with_its_step(spark, tmp_path, model, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, times in enumerate(FILES):
        land(landing, i, times)
    whole, stopped = Lakehouse(str(tmp_path / "whole")), Lakehouse(str(tmp_path / "stopped"))
    wanted = catch_up(spark, landing, whole, model)

    class Failing(backlog.GoldBatchWriter):
        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            if batch_id == 2:
                raise RuntimeError("made up: stopped after Gold's rows were written, before the step was committed")

    with monkeypatch.context() as patched:
        patched.setattr(backlog, "GoldBatchWriter", Failing)
        with pytest.raises(Exception, match="made up"):
            catch_up(spark, landing, stopped, model)
    assert catch_up(spark, landing, stopped, model) == wanted
    gold = [sorted(map(str, read_gold(spark, lake.gold, with_batch_id=True).collect())) for lake in (whole, stopped)]
    assert gold[0] == gold[1]


def test_bronze_writes_ahead_but_keeps_its_turn(spark, tmp_path):
    """The rows of a step are written while others take the one before, and only in place afterwards."""
    table, seen = tmp_path / "bronze", []

    def turn():
        seen.append((len(list(table.glob("_staging/*/_SUCCESS"))), sorted(p.name for p in table.glob("step=*"))))

    write = backlog.StepWriter(str(table), turn)
    table.mkdir()
    for step in (0, 1, 1):
        write(spark.range(3), step)
    assert seen == [(1, []), (1, ["step=0"])]
    assert spark.read.parquet(str(table)).count() == 6


def test_empty_landing_folder_has_no_steps(spark, tmp_path, model):
    (tmp_path / "landing").mkdir()
    assert catch_up(spark, tmp_path / "landing", Lakehouse(str(tmp_path / "lake")), model) == {}
