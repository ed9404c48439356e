"""The change log has a version per landing file, however many files share a micro-batch."""

import pytest

from clickscore.sources.lakehouse import Lakehouse, read_gold
from clickscore.streaming import versions
from clickscore.streaming.job import run_scoring_job
from tests.fixtures import write_landing_file
from tests.test_streams import ev, model

# Made up for the test: totals that grow over files, late rows, an unknown product that moves the watermark, and a file without events.
FILES = [
    [ev("a", "00:00:10"), ev("a", "00:00:11"), ev("b", "00:00:10", "b")], [ev("a", "00:00:20"), ev("z", "00:30:00", "z")],
    [ev("a", "00:00:30")], [ev("a", "00:00:40"), ev("b", "00:20:30"), ev("c", "00:19:30")], ["{}"],
    [ev("b", "00:20:40"), ev("a", "00:41:00")], [ev("b", "00:30:20")], [ev("b", "00:30:30"), ev("a", "00:41:10")],
]


def land(folder, files, first=0):
    for k, lines in enumerate(files, first):
        write_landing_file(str(folder), f"f{k}.json", lines, 1_700_000_000 + 10 * k)


def rows(log):
    return sorted(map(str, log.select("batch_id", "window", "user_session", "cart_value", "depth", "intent_score").collect()))


@pytest.fixture(scope="module")
def one_by_one(spark, model, tmp_path_factory):
    """The log of a stream that takes one file at a time."""
    root = tmp_path_factory.mktemp("single")
    land(root / "landing", FILES)
    lake = run_scoring_job(spark, str(root / "landing"), str(root / "lake"), model, max_files_per_trigger=1, with_silver=False)
    return rows(read_gold(spark, lake.gold, with_batch_id=True))


def test_one_batch_of_many_files_writes_every_version(spark, tmp_path, model, one_by_one):
    land(tmp_path / "landing", FILES)
    lake = versions.run_change_log(spark, str(tmp_path / "landing"), str(tmp_path / "lake"), model)
    assert rows(versions.read_change_log(spark, lake)) == one_by_one
    assert [p.name for p in (tmp_path / "lake" / "gold").glob("batch_id=*")] == ["batch_id=0"]


@pytest.mark.parametrize("cut", [1, 3])
def test_later_files_go_on_from_earlier_totals(spark, tmp_path, model, one_by_one, cut, monkeypatch):
    landing, lake = tmp_path / "landing", str(tmp_path / "lake")
    land(landing, FILES[:cut])
    versions.run_change_log(spark, str(landing), lake, model)
    land(landing, FILES[cut:], cut)

    class Failing(versions.GoldBatchWriter):
        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            if "weighted_energy" in batch.columns:
                raise RuntimeError("made up: stopped after the rows were written, before the batch was committed")

    with monkeypatch.context() as patched:
        patched.setattr(versions, "GoldBatchWriter", Failing)
        with pytest.raises(Exception, match="made up"):
            versions.run_change_log(spark, str(landing), lake, model)
    versions.run_change_log(spark, str(landing), lake, model)
    assert rows(versions.read_change_log(spark, Lakehouse(lake))) == one_by_one
