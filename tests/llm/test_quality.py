import re

from clickscore.llm.quality import METRICS, document_quality, drop_low_quality, host_failures, quality_verdicts


def plain_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    places, covered = {}, set()
    for i, w in enumerate(windows):
        places.setdefault(w, []).append(i)
    for same in places.values():
        if len(same) > 1:
            covered |= {i + k for i in same for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)
    )


def check(rows, texts):
    for row in rows:
        values = plain_metrics(texts[row.doc_id])
        assert tuple(row[m] for m in METRICS) == values
        assert row.base_failed == (values[0] < 50 or 100 * values[4] > 50 * values[0])
        assert not (row.base_failed and row.kept)


def test_metrics_match_a_plain_count(docs_of, spark, sf001, small_documents):
    texts = [None, "", " \n\t", "a b", "a b c a b c a b c", "x\nx\n\n x\nx", "é#😀 *|< a\x0bb\x85c", "a a a a a a", "w " * 3000]
    texts += [" ".join(f"w{i}" for i in range(60))]
    check(quality_verdicts(docs_of([(i, t, "s") for i, t in enumerate(texts)])).collect(), texts)
    rows = document_quality(spark, sf001).collect()
    assert len(rows) == len(small_documents)
    check(rows, dict(zip(small_documents.doc_id, small_documents.text)))


def test_bad_hosts_lose_their_good_documents(docs_of):
    good, bad = " ".join(f"w{i}" for i in range(80)), "too short"
    rows = [(i, good, f"host{i % 5}") for i in range(200)]
    rows += [(1000 + i, bad, "filler") for i in range(60)] + [(2000, good, "filler"), (2001, good, None), (2002, bad, "lone")]
    docs = docs_of(rows)
    kept = {r.doc_id for r in quality_verdicts(docs).where("kept").collect()}
    assert kept == {*range(200), 2001}
    table = drop_low_quality(docs)
    assert table.columns == docs.columns and {r.doc_id for r in table.collect()} == kept


def test_small_hosts_are_pulled_to_the_mean(spark):
    rows = [("big", i < 10) for i in range(100)] + [("small", True)]
    rates = {r.host: r.failure_rate for r in host_failures(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert abs(rates["big"] - 0.1) < 0.02 and rates["small"] < 1


def test_empty_table(docs_of):
    assert quality_verdicts(docs_of([])).count() == 0 and drop_low_quality(docs_of([])).count() == 0
