"""Document fingerprints by consistent weighted sampling of word counts.

Each of ``SAMPLES`` samples picks one word of the text, with a level that depends
on the word's count. The picks are driven by gamma-distributed numbers that are
a fixed function of the word, so two texts agree on a sample with a probability
equal to the generalised Jaccard similarity of their word counts: the sum of
the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm.rows import read_documents

SAMPLES = 64
_DIGITS = 4  # hexadecimal digits per sample
_LAST_ID = 2**63 - 1


def _uniform(words: np.ndarray, stream: int) -> np.ndarray:
    """Two numbers in (0, 1) for each word and sample, from a 64-bit mix of both."""
    with np.errstate(over="ignore"):
        x = words[:, None] + np.arange(stream * SAMPLES + 1, (stream + 1) * SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return ((x >> np.uint64(32)) + 0.5) / 2.0**32, ((x & np.uint64(0xFFFFFFFF)) + 0.5) / 2.0**32


def _picks(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(priority, pick) per word and sample; a text's sample is the pick with the lowest priority."""
    (u1, u2), (u3, u4), (beta, _) = (_uniform(words, s) for s in range(3))
    r, c = -np.log(u1 * u2), -np.log(u3 * u4)  # Gamma(2, 1)
    level = np.floor(np.log(counts)[:, None] / r + beta)
    priority = np.log(c) - r * (level - beta + 1)
    with np.errstate(over="ignore"):
        mark = (words[:, None] ^ level.astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return priority.astype(np.float32), (mark >> np.uint64(48)).astype(np.uint16)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """One row of samples per text; all zero for a text without words."""
    known: dict[tuple[bytes, int], int] = {}
    own = [
        [known.setdefault(item, len(known)) for item in Counter((t or "").encode("utf-8", "surrogatepass").lower().split()).items()]
        for t in texts
    ]
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    if not known:
        return out
    words = np.array([xxhash.xxh64_intdigest(w) for w, _ in known], dtype=np.uint64)
    counts = np.array([n for _, n in known], dtype=np.float64)
    parts = [_picks(words[i : i + 4096], counts[i : i + 4096]) for i in range(0, len(words), 4096)]
    priority, pick = (np.concatenate(x) for x in zip(*parts))
    samples = np.arange(SAMPLES)
    for i, rows in enumerate(own):
        if rows:
            rows = np.array(rows)
            out[i] = pick[rows[priority[rows].argmin(axis=0)], samples]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def _hex(row: np.ndarray) -> str:
    return row.astype(">u2").tobytes().hex()


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come range by range in descending order; the row after one is its next document."""
    held = None
    for batch in batches:
        for at in range(0, len(batch), 250):
            rows = batch.iloc[at : at + 250]
            if held is not None:
                rows = pd.concat([held, rows])
            held = rows.iloc[-1:]
            texts = rows["text"].tolist()
            edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:])]
            own, changed = fingerprints(texts), fingerprints(edited)
            out = pd.DataFrame({
                "id": rows["id"].iloc[:-1].array, "n_chars": [len(t) for t in texts[:-1]],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": [_hex(r) for r in own[:-1]], "edited_fingerprint": [_hex(r) for r in changed],
                "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
                "near_next": [likeness(a, b) for a, b in zip(own, own[1:])],
            })
            # A range ends with the first row of the next one, which is only there to be compared with.
            yield out[(rows["bucket"].to_numpy()[:-1] == rows["bucket"].to_numpy()[1:]) & ~rows["borrowed"].to_numpy()[:-1]]


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges: int | None = None) -> DataFrame:
    """(id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next) per row.

    The next document is the one with the next smaller id, and for the smallest
    the largest; a single document is its own next. The edited text has its last
    half replaced by the start of the next document's text. Null ids come last,
    equal ids in the order of their texts. The rows are dealt to ranges of ids;
    each range also gets the first row of the next range, so no task sees more.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = F.coalesce(F.col("id"), F.lit(-_LAST_ID - 1))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = rows.select(F.percentile_approx(order, shares or [0.5], 10_000)).first()[0] or []
    # Larger ids come first: a row's range is the number of cuts above its id.
    cuts_column = F.array(*(F.lit(int(c)) for c in sorted(set(cuts))))
    bucket: Column = F.size(F.filter(cuts_column, lambda c: c > order))
    heads = [tuple(r) for r in rows.groupBy(bucket.alias("bucket")).agg(F.max(order)).orderBy("bucket").collect()]
    if not heads:
        return _named(rows.limit(0).select("id", F.lit(0).alias("bucket"), F.lit(False).alias("borrowed"), F.lit(0).alias("place"), "text"), docs, id_col)
    # The first text of each range, found again by id; one row per range.
    first = F.create_map(*(F.lit(x) for (b, _), (p, _) in zip(heads, heads[-1:] + heads[:-1]) for x in (b, p)))
    placed = rows.withColumn("bucket", bucket)
    head_ids = [h for _, h in heads]
    heading = placed.where(order.isin(head_ids)).groupBy("bucket", "id").agg(F.min("text").alias("text"))
    lent = heading.select("id", F.element_at(first, F.col("bucket")).alias("bucket"), F.lit(True).alias("borrowed"), "text")
    dealt = placed.select("id", "bucket", F.lit(False).alias("borrowed"), "text").unionByName(lent)
    return _named(dealt, docs, id_col)


def _named(dealt: DataFrame, docs: DataFrame, id_col: str) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        dealt.select("id", "bucket", "borrowed", "text").repartition("bucket")
        .sortWithinPartitions("bucket", "borrowed", F.desc_nulls_last("id"), "text")
        .mapInPandas(_compared, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
        .withColumnRenamed("id", id_col)
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return compare_with_next(read_documents(spark, tables_dir))
