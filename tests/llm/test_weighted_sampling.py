import hashlib
import random
from collections import Counter

import numpy as np

from clickscore.llm.weighted_sampling import compare_with_next, document_fingerprints, fingerprints, likeness


def test_collision_rate_is_the_weighted_jaccard():
    rng = random.Random(1)
    gaps = []
    for _ in range(300):
        a = rng.choices("abcdefghijkl", weights=range(1, 13), k=60)
        b = a[: rng.randint(0, 60)] + rng.choices("abcdefghijkl", k=30)
        x, y = Counter(a), Counter(b)
        exact = sum((x & y).values()) / sum((x | y).values())
        one, two = fingerprints([" ".join(a), " ".join(b)])
        gaps.append(likeness(one, two) - exact)
    assert abs(np.mean(gaps)) < 0.01 and np.std(gaps) < 0.08


def check(rows, texts):
    """texts: in descending order of their ids."""
    assert len(rows) == len(texts)
    for i, (doc, text) in enumerate(texts):
        following = texts[(i + 1) % len(texts)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = rows[doc]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == rows[doc].fingerprint and len(row.fingerprint) == 256
        nxt = rows[texts[(i + 1) % len(texts)][0]].fingerprint
        same = sum(row.fingerprint[k : k + 4] == nxt[k : k + 4] for k in range(0, 256, 4)) / 64
        assert row.near_next == same


def test_next_document(docs_of, spark, sf001, small_documents):
    table = small_documents.sort_values("doc_id", ascending=False)
    check({r.doc_id: r for r in document_fingerprints(spark, sf001).collect()}, list(zip(table.doc_id, table.text)))
    texts = [(9, "é😀 b c"), (7, ""), (4, "one"), (2, "x y z " * 9), (-3, " ")]
    for n in (1, 2, 5):
        docs = docs_of([(i, t or None, "s") for i, t in texts[:n]])
        check({r.doc_id: r for r in compare_with_next(docs, ranges=3).collect()}, texts[:n])
    assert compare_with_next(docs_of([])).count() == 0
    repeated = docs_of([(1, "a", "s"), (1, "a", "s"), (None, "b", "s"), (None, None, "s")])
    assert compare_with_next(repeated, ranges=3).count() == 4
