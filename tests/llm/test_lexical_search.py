import math
import random
import re
from collections import Counter

import pytest

from clickscore.llm.lexical_search import Corpus, Searcher, benchmark_matches, terms, top_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plainly(docs, items):
    """Scores every document for every item."""
    counted = [(i, Counter(found(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    number, total = len(counted), sum(n for _, _, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * n + 1))) for t, n in holding.items()}
    for item, text in dict.fromkeys(items):
        scored = []
        for i, c, n in counted:
            m = 100 - 90 + 90 * n * number // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(found(text)) if t in c)
            if score:
                scored.append((-score, i is None, i or 0, i))
        for rank, (score, _, _, i) in enumerate(sorted(scored)[:10], 1):
            yield item, rank, i, -score


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_benchmark(spark, folder, request):
    tables = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    assert in_order(benchmark_matches(spark, tables).collect()) == in_order(plainly(docs, items))


def test_ties_nulls_blocks_and_clashing_names(spark, docs_of, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["Été", "b2", "C", "d-e", "_", "日本 f"], k=rng.randint(0, 6))) for _ in range(80)]
    rows = [(2**60 + i // 2, t) for i, t in enumerate(texts)] + [(None, "b2 c"), (None, None), (5, "b2 C"), (5, "b2 C")]
    items = [(1, "c été"), (1, "c été"), (2, None), (3, "B2, b2; 日本"), (None, "f"), (4, "nowhere")]
    docs = docs_of([(i, t, "s") for i, t in rows]).withColumnRenamed("source", "rank").repartition(4)
    asked = spark.createDataFrame(items, "item_id int, text string")
    for block in (10**6, 5):
        monkeypatch.setattr("clickscore.llm.lexical_search.BLOCK_CHARS", block)
        assert in_order(top_documents(docs, asked).collect()) == in_order(plainly(rows, items))
    assert top_documents(docs_of([]), asked).count() == 0 and top_documents(docs, asked.limit(0)).count() == 0


def test_bounds_spare_scoring_but_lose_nothing():
    rng = random.Random(4)
    docs = [Counter(terms(" ".join(f"w{min(int(rng.expovariate(0.02)), 400)}" for _ in range(50)))) for _ in range(3000)]
    corpus = Corpus(len(docs), 50 * len(docs), Counter(t for d in docs for t in d))
    lists = []
    for width in (1, 64, 4096):
        searcher = Searcher([[b"w3", b"w200", b"w350"], [b"w9"]], corpus, width=width)
        for i in range(0, 3000, 100):
            searcher.show(list(range(i, i + 100)), docs[i : i + 100])
        lists.append(searcher.best)
    assert lists[0] == lists[1] == lists[2] and len(lists[0][0]) == 10
