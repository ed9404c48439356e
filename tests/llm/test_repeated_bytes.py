"""All texts here are made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest

from clickscore.llm.repeated_bytes import LENGTH, documents_without_repeats, repeated_spans, strip_repeats


def plainly(texts):
    """Counts every string of the corpus and removes those that occur twice."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(c for c, g in zip(text, gone) if not g)
        yield len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest()


def check(result, ids, texts):
    got = sorted((r.doc_id is None, r.doc_id or 0, *r[1:]) for r in result.collect())
    assert got == sorted((i is None, i or 0, *row) for i, row in zip(ids, plainly(texts)))


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def shared():
    """Texts around a few common passages, with copies, edits, loops, and lengths just at the limit."""
    rng = random.Random(5)
    common = [words(rng, 60) for _ in range(3)]
    texts = [words(rng, rng.randint(0, 50)) + rng.choice(common) + words(rng, rng.randint(0, 50)) for _ in range(60)]
    texts += [t[:150] + "X" + t[151:] for t in texts[:10]] + texts[:5]
    texts += ["a" * 900, "ab" * 99 + "a", "ab" * 100 + "a", "xyz" * 80, "q" * LENGTH, "r" * (LENGTH - 1), "r" * (LENGTH - 1), "", None, None]
    loop = words(rng, 12)
    return texts + [loop * 9, "\0" * 300, common[0][:LENGTH], common[0][1:LENGTH]]


def test_removes_what_a_plain_count_finds(docs_of, shared):
    docs = docs_of([(i, t, "s") for i, t in enumerate(shared)])
    check(strip_repeats(docs), range(len(shared)), shared)
    check(strip_repeats(docs, hot=5), range(len(shared)), shared)


def test_whole_documents(spark, sf001, small_documents):
    check(documents_without_repeats(spark, sf001), small_documents.doc_id, small_documents.text)


def test_repeated_rows_null_ids_and_other_columns(docs_of, shared):
    rows = [(1, shared[0], "s")] * 3 + [(None, shared[1], "s")] * 2 + [(None, None, "s"), (2, shared[2], "s")]
    docs = docs_of(rows).withColumnRenamed("source", "n_bytes").withColumnRenamed("lang", "mark")
    check(strip_repeats(docs), [r[0] for r in rows], [r[1] for r in rows])
    assert strip_repeats(docs_of([])).count() == 0


def test_merged_transforms_agree_with_comparing_strings():
    rng = random.Random(2)
    base = bytes(rng.choices(b"abc", k=900))
    texts = sorted({base[i : i + rng.randint(LENGTH, 400)] for i in rng.choices(range(500), k=400)} | {b"b" * 270})
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for text, spans in zip(texts, repeated_spans(texts, [1] * len(texts))):
        covered = {k for i in range(len(text) - LENGTH + 1) if seen[text[i : i + LENGTH]] > 1 for k in range(i, i + LENGTH)}
        assert covered == {k for s, e in spans for k in range(s, e)}
