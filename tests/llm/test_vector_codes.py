import hashlib

import numpy as np
import pytest

from clickscore.llm.vector_codes import assign, compress, compressed_embeddings, reassign


def plainly(rows, entries=64):
    """Lloyd's rounds that compare every part with every entry."""
    kept = [(i, v, label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    if not kept:
        return []
    parts = np.array([np.floor(256 * np.array(v, float)) for _, v, _ in kept], np.int64).reshape(len(kept), 16, -1)
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, kept[k][0] or 0))[:entries]
    books = parts[first].copy()
    for done in range(3):
        apart = ((parts[:, None] - books[None]) ** 2).sum(3)
        codes = apart.argmin(1)
        if done < 2:
            for p in range(16):
                for e in range(len(books)):
                    own = parts[codes[:, p] == e, p]
                    if len(own):
                        books[e, p] = own.sum(0) // len(own)
    errors = apart.min(1).sum(1).tolist()
    total = {}
    for (_, _, label), error in zip(kept, errors):
        total[label] = total.get(label, 0) + error
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    return [(i, bytes(c.astype(np.uint8)).hex(), e, total[label], digest) for (i, _, label), c, e in zip(kept, codes, errors)]


def in_order(rows):
    return sorted((r[0] is None, r[0] or 0, *r[1:]) for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_all_embeddings(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    got = in_order(compressed_embeddings(spark, tables).collect())
    if len({r[0] for r in rows}) == len(rows):
        assert got == in_order(plainly(rows))
    else:
        assert len(got) == len(plainly(rows))


def test_gaps_repeats_and_few_rows(spark):
    rng = np.random.default_rng(3)
    schema = "vec_id long, embedding array<double>, label string, code int"
    rows = [(2**60 + k, rng.normal(size=32).round(1).tolist(), "ab"[k % 2] if k % 3 else None, k) for k in range(90)]
    rows += [rows[-1]] * 4 + [(None, [0.5] * 32, "a", 0), (1, None, "a", 0), (2, [None] + [0.0] * 31, "a", 0)]
    rows += [(3, [float("nan")] * 32, "a", 0), (4, [float("-inf")] * 32, "b", 0)]
    for part in (rows, rows[-6:], rows[:2]):
        got = compress(spark.createDataFrame(part, schema).repartition(5)).collect()
        assert in_order(got) == in_order(plainly([r[:3] for r in part]))
    assert compress(spark.createDataFrame(rows[-3:], schema)).count() == 0
    with pytest.raises(Exception, match="divisible"):
        compress(spark.createDataFrame([(1, [1.0], "a", 0)], schema)).count()


def test_comparing_moved_entries_gives_the_full_assignment():
    rng = np.random.default_rng(4)
    for _ in range(50):
        vectors = rng.integers(-2, 3, (60, 3, 2)).astype(float)
        before = rng.integers(-2, 3, (3, 8, 2))
        moved = rng.random((3, 8)) < rng.random()
        after = np.where(moved[:, :, None], rng.integers(-2, 3, before.shape), before)
        codes, nearest = reassign(vectors, *assign(vectors, before), after, moved)
        full = assign(vectors, after)
        assert (codes == full[0]).all() and (nearest == full[1]).all()
