"""Compressing vectors to one short code per part, with codebooks learned by Lloyd's rounds.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. A round assigns every part and then moves
each entry to the mean of its parts. All arithmetic is in whole numbers, so the
result doesn't depend on how rows are spread over tasks.

Only the first assignment compares every part with every entry. Later, a part
whose entry didn't move keeps its exact distance, and all entries that didn't move
are still no nearer; so it is compared with the moved entries alone. Parts whose entry
moved are compared with all again. Of equally near entries the first counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clickscore.session import checkpoint_root

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 22  # squares of such numbers, summed over a part, stay exact in 64-bit floats


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of ``parts`` (rows) to ``entries`` (columns); exact, as all values are whole."""
    return (parts**2).sum(1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(1)


def assign(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, distances) per vector and part, each part compared with all entries of its book."""
    codes, nearest = np.empty(vectors.shape[:2], np.uint8), np.empty(vectors.shape[:2])
    for p, book in enumerate(books):
        found = distances(vectors[:, p], book)
        codes[:, p] = found.argmin(1)
        nearest[:, p] = found.min(1)
    return codes, nearest


def reassign(vectors: np.ndarray, codes: np.ndarray, nearest: np.ndarray, books: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``assign`` gives after the ``moved`` entries (part, entry) changed, from the assignment before."""
    codes, nearest = codes.copy(), nearest.copy()
    for p, book in enumerate(books):
        lost = moved[p, codes[:, p]]
        if lost.any():
            found = distances(vectors[lost, p], book)
            codes[lost, p] = found.argmin(1)
            nearest[lost, p] = found.min(1)
        active = np.flatnonzero(moved[p])
        kept = np.flatnonzero(~lost)
        if len(active) and len(kept):
            found = distances(vectors[kept, p], book[active])
            code, distance = active[found.argmin(1)], found.min(1)
            nearer = (distance < nearest[kept, p]) | ((distance == nearest[kept, p]) & (code < codes[kept, p]))
            codes[kept[nearer], p] = code[nearer]
            nearest[kept[nearer], p] = distance[nearer]
    return codes, nearest


def _totals(vectors: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Per part and entry: the sum of its parts' components, then their number."""
    ones = np.concatenate([vectors, np.ones((*vectors.shape[:2], 1))], axis=2)
    return np.stack([(codes[:, p] == np.arange(entries)[:, None]).astype(float) @ ones[:, p] for p in range(codes.shape[1])])


def _matrix(column: pa.Array, kind: str, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), parts, -1)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _assigned(books: np.ndarray, moved: np.ndarray | None, kinds: pa.Schema):
    """Assigns all vectors; the last rows of a task hold its totals for moving the entries."""
    parts, entries = books.shape[:2]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, books.shape[2] + 1), np.int64)
        for batch in batches:
            for i in range(0, len(batch), 4096):
                rows = batch.slice(i, 4096)
                vectors = _matrix(rows["vector"], "<i4", parts).astype(float)
                if moved is None:
                    codes, nearest = assign(vectors, books)
                else:
                    codes, nearest = _matrix(rows["code"], "u1", parts)[:, :, 0], _matrix(rows["distance"], "<f8", parts)[:, :, 0]
                    codes, nearest = reassign(vectors, codes, nearest, books, moved)
                totals += _totals(vectors, codes, entries).astype(np.int64)
                yield _batch(kinds, len(rows), id=rows["id"], label=rows["label"], vector=rows["vector"], code=_packed(codes), distance=_packed(nearest))
        sums = totals.reshape(parts * entries, -1)
        used = np.flatnonzero(sums[:, -1])
        yield _batch(kinds, len(used), slot=pa.array(used, pa.int32()), totals=pa.array(sums[used].tolist(), pa.list_(pa.int64())))

    return work


def _batch(kinds: pa.Schema, size: int, **columns: pa.Array) -> pa.RecordBatch:
    """The given columns, and nulls for the others."""
    return pa.RecordBatch.from_arrays([columns.get(k.name, pa.nulls(size, k.type)) for k in kinds], names=kinds.names)


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    sums = (
        state.where("slot IS NOT NULL").select("slot", F.posexplode("totals").alias("at", "x"))
        .groupBy("slot", "at").agg(F.sum("x").alias("x")).collect()
    )
    totals = np.zeros((books.shape[0] * books.shape[1], books.shape[2] + 1), np.int64)
    for slot, at, x in sums:
        totals[slot, at] = x
    means = totals[:, :-1] // np.maximum(totals[:, -1:], 1)
    return np.where(totals[:, -1:] > 0, means, books.reshape(len(means), -1)).reshape(books.shape)


def _whole_numbers(parts: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.floor(SCALE * np.array(v, np.float64)) for v in batch["vector"].to_pylist()]
            if any(not len(v) or len(v) % parts or (np.abs(v) > LARGEST).any() for v in vectors):
                raise ValueError(f"vectors need a length divisible by {parts} and components up to {LARGEST // SCALE}")
            whole = pa.array([v.astype("<i4").tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], whole], names=["id", "label", "vector"])

    return convert


def compress(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) per usable vector.

    Vectors that are null or hold null or non-finite components are left out. The others are
    floored to whole 256ths, and must share one length that ``parts`` divides. The codebooks start
    from the ``entries`` (up to 256) vectors with the smallest ids, null ids last, equal ids by vector;
    with fewer vectors there are fewer entries. ``error`` is the squared distance between a vector and its
    code's entries, ``label_error`` its sum over all vectors with an equal label; null labels are equal.
    """
    checkpoint_root(table.sparkSession)
    kept = f"id {table.schema[id_col].dataType.simpleString()}, label {table.schema[label_col].dataType.simpleString()}"
    x = F.col(vector_col)
    usable = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = table.where(usable).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), x.alias("vector"))
    whole = vectors.mapInArrow(_whole_numbers(parts), f"{kept}, vector binary").checkpoint()
    if whole.select(F.length("vector")).distinct().count() > 1:
        raise ValueError("the vectors differ in length")
    first = [r[0] for r in whole.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()]
    length = len(first[0]) // 4 if first else 0
    books = np.frombuffer(b"".join(first), "<i4").astype(np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)

    empty = {"code": "binary", "distance": "binary", "slot": "int", "totals": "array<long>"}
    state = whole.select("*", *(F.lit(None).cast(t).alias(c) for c, t in empty.items()))
    kinds, moved = to_arrow_schema(state.schema), None
    for done in range(rounds + 1 if first else 0):
        state = state.where("slot IS NULL").mapInArrow(_assigned(books, moved, kinds), state.schema).checkpoint()
        if done < rounds:
            before, books = books, _moved_books(state, books)
            moved = (books != before).any(axis=2)

    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = state.where("slot IS NULL").mapInArrow(_summed, f"{kept}, code string, error long")
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = pa.array([c.hex() for c in batch["code"].to_pylist()], pa.string())
        errors = pa.array([int(np.frombuffer(d, "<f8").sum()) for d in batch["distance"].to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], codes, errors], names=["id", "label", "code", "error"])


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    return compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
