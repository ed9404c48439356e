"""Removing long byte strings that occur more than once in a corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
somewhere else, in the same document or another. The strings are found in two
steps.

**Passages.** Every string of that length takes the smallest hash among its
``GRAM``-byte grams as its mark. Equal strings have equal marks, and
neighbouring strings mostly share theirs, so a text falls into passages: runs of
strings with one mark. A mark that occurs once can't belong to a repeated string.
A mark whose passages are all equal needs no comparing either: if there are two
or more, they repeat as a whole. Equal passages are folded into one with a count.

**Merged transforms.** The other passages are compared mark by mark, many marks
at a time. They are dealt to shards, and each shard gets its Burrows-Wheeler
transform. The transforms are merged by refining an interleaving: each step puts
the suffixes in the order of the two bytes before them, which the transforms hold,
and so moves on to the suffixes that start two bytes earlier. After each step,
suffixes that share a longer prefix stand together, and one that stands alone is
dropped. Those left after ``LENGTH`` bytes are the intervals of repeated strings;
no suffix is sorted again.

A mark with more than ``HOT`` passages would be too much for one task. Its strings
are counted by their hashes instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm.rows import read_documents
from clickscore.session import work_dir

LENGTH = 200
GRAM = 64
HOT = 50_000
_MARKED = LENGTH - GRAM + 1  # grams in a string
_CHUNK = 1 << 18  # bytes handled at once when marking
_LONGEST = 4096  # strings in one passage
_SHARD = 1 << 16  # bytes in one shard
_MERGED = 1 << 18  # bytes of passages compared at once
_FACTOR = 0x9E3779B97F4A7C15


def _sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x, done = pick(x[:-done], x[done:]), 2 * done
    return pick(x[: len(x) - width + done], x[width - done :]) if done < width else x


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    with np.errstate(over="ignore"):
        while size < GRAM:
            h, size = h[:-size] * np.uint64(pow(_FACTOR, size, 2**64)) + h[size:], 2 * size
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def passages(pieces: list[bytes]) -> tuple[np.ndarray, ...]:
    """(piece, start, strings, mark, loops) of each passage of texts of ``LENGTH`` or more bytes.

    ``strings`` is the number of strings that start in the passage; ``loops`` says
    that its mark may lie at two places in it, so that it can repeat within itself.
    """
    sizes = np.array([len(p) for p in pieces])
    bases = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    grams = _gram_hashes(np.frombuffer(b"".join(pieces), np.uint8))
    marks = _sliding(np.minimum, grams, _MARKED)
    owner = np.repeat(np.arange(len(pieces)), sizes)[: len(marks)]
    place = np.arange(len(marks)) - bases[owner]
    first = np.ones(len(marks), bool)
    first[1:] = (marks[1:] != marks[:-1]) | (place[1:] % _LONGEST == 0) | (place[1:] == (sizes - LENGTH + 1)[owner[1:]])
    begin = np.flatnonzero(first)
    strings = np.diff(np.append(begin, len(marks)))
    inside = place[begin] <= sizes[owner[begin]] - LENGTH
    begin, strings = begin[inside], strings[inside]
    # Grams that are the smallest of some string; the same one twice in a row is a loop.
    edge = np.zeros(_MARKED - 1, np.uint64)
    chosen = grams[grams == _sliding(np.maximum, np.concatenate([edge, marks, edge]), _MARKED)]
    looped = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
    return owner[begin], place[begin], strings, marks[begin], np.isin(marks[begin], looped)


def _marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        held: list[tuple[int, int, bytes]] = []
        size = 0
        for row, text in enumerate(batch["text"]):
            for start in range(0, len(text) - LENGTH + 1, _CHUNK):
                held.append((row, start, text[start : start + _CHUNK + LENGTH - 1]))
                size += len(held[-1][2])
                if size >= _CHUNK:
                    yield _passage_rows(batch, held)
                    held, size = [], 0
        if held:
            yield _passage_rows(batch, held)


def _passage_rows(batch: pd.DataFrame, held: list[tuple[int, int, bytes]]) -> pd.DataFrame:
    pieces = [p for _, _, p in held]
    piece, start, strings, mark, loops = passages(pieces)
    rows = np.array([r for r, _, _ in held])[piece]
    ends = start + strings + LENGTH - 1
    text = (xxhash.xxh64_intdigest(pieces[p][a:b]) for p, a, b in zip(piece.tolist(), start.tolist(), ends.tolist()))
    return pd.DataFrame({
        "a": batch["a"].to_numpy()[rows], "b": batch["b"].to_numpy()[rows],
        "start": (np.array([s for _, s, _ in held])[piece] + start).astype(np.int32), "size": (ends - start).astype(np.int32),
        "mark": mark.view(np.int64), "passage": np.fromiter(text, np.uint64, len(piece)).view(np.int64),
        "places": (1 + loops).astype(np.int32),
    })


class Transform:
    """The Burrows-Wheeler transform of a shard of texts, two bytes a step."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        size, ahead = len(data), 8
        key = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
        for width in (1, 2, 4):
            key = (key[:-width] << np.uint64(8 * width)) | key[width:]
        key = key[:size]
        while True:
            order = np.argsort(key)
            ranked = key[order]
            rank = np.empty(size, np.uint64)
            rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1])).astype(np.uint64)
            if ahead >= LENGTH or rank[order[-1]] == size - 1:
                break
            key = (rank << np.uint64(32)) | np.append(rank[ahead:] + np.uint64(1), np.zeros(min(ahead, size), np.uint64))[:size]
            ahead *= 2
        self.place = order  # where the suffix of each rank starts
        rank = np.empty(size, np.int64)
        rank[order] = np.arange(size)
        self.before = (data[order - 2].astype(np.uint16) << np.uint16(8)) | data[order - 1]
        self.previous = rank[order - 2].astype(np.int32)  # the rank of the suffix two bytes earlier
        # Suffixes with a whole string before them in their own text; the refinement starts there.
        ends = np.cumsum([len(t) + 1 for t in texts])
        into = np.arange(size) - np.repeat(ends - [len(t) + 1 for t in texts], [len(t) + 1 for t in texts])
        self.ready = np.flatnonzero(into[order] >= LENGTH)


def repeated_starts(shards: list[Transform]) -> list[np.ndarray]:
    """For each shard, where the strings start that occur twice or more in all shards together."""
    bases = np.cumsum([0] + [len(s.place) for s in shards])
    before = np.concatenate([s.before for s in shards])
    previous = np.concatenate([s.previous + np.int32(b) for s, b in zip(shards, bases)])
    merged = np.concatenate([s.ready + b for s, b in zip(shards, bases)]).astype(np.int32)
    group = np.zeros(len(merged), np.int32)
    for _ in range(LENGTH // 2):
        if not len(merged):
            break
        byte = before[merged]
        order = np.argsort(byte, kind="stable")
        merged, byte, group = merged[order], byte[order], group[order]
        first = np.ones(len(merged) + 1, bool)
        first[1:-1] = (byte[1:] != byte[:-1]) | (group[1:] != group[:-1])
        shared = ~(first[:-1] & first[1:])
        group = np.cumsum(first[:-1], dtype=np.int32)[shared]
        merged = previous[merged[shared]]
    merged = np.sort(merged)
    cuts = np.searchsorted(merged, bases)
    return [s.place[merged[i:j] - b] for s, b, i, j in zip(shards, bases, cuts, cuts[1:])]


def _spans(starts: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the runs covered by strings at the sorted ``starts``."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > LENGTH)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + LENGTH).tolist()))


def repeated_spans(texts: list[bytes], counts: list[int]) -> list[list[tuple[int, int]]]:
    """For each of different ``texts``, the parts covered by strings that occur twice; ``counts`` says how often each text does."""
    shards, held, size = [], [], 0
    bounds = [0]
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _SHARD:
            shards.append(Transform(held))
            bounds.append(bounds[-1] + len(held))
            held, size = [], 0
    if held:
        shards.append(Transform(held))
        bounds.append(bounds[-1] + len(held))
    found: list[list[tuple[int, int]]] = []
    for starts, i, j in zip(repeated_starts(shards), bounds, bounds[1:]):
        starts = np.sort(starts)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[i:j]])
        cuts = np.searchsorted(starts, begins)
        found += [_spans(starts[a:b] - at) for a, b, at in zip(cuts, cuts[1:], begins)]
    return [[(0, len(t))] if n > 1 else spans for t, n, spans in zip(texts, counts, found)]


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come in the order of their marks; all passages of a mark are compared together."""
    held: list[pd.DataFrame] = []
    size = 0

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        spans = repeated_spans(rows["text"].tolist(), rows["copies"].tolist())
        out = rows[["mark", "passage"]].assign(spans=[[{"start": s, "end": e} for s, e in x] for x in spans])
        return out[[bool(x) for x in spans]]

    for batch in batches:
        held.append(batch)
        size += int(batch["text"].str.len().sum())
        if size >= _MERGED:
            rows = pd.concat(held)
            whole = (rows["mark"] != rows["mark"].iloc[-1]).to_numpy()
            if whole.any():
                yield compared(rows[whole])
            held = [rows[~whole]]
            size = int(held[0]["text"].str.len().sum())
    if held:
        yield compared(pd.concat(held))


_SPANS = "array<struct<start int, end int>>"


def _hot_spans(pieces: DataFrame) -> DataFrame:
    """The same answer for marks with very many passages, by counting the hashes of their strings."""
    at = F.explode(F.sequence(F.lit(0), F.col("size") - LENGTH))
    strings = pieces.select("mark", "passage", "copies", "text", at.alias("at")).select(
        "mark", "passage", "copies", "at",
        F.sha2(F.substring("text", F.col("at") + 1, F.lit(LENGTH)), 256).substr(1, 32).alias("string"),
    )
    repeated = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    span = F.struct(F.col("at").alias("start"), (F.col("at") + LENGTH).alias("end"))
    return strings.join(repeated, "string").groupBy("mark", "passage").agg(F.collect_set(span).alias("spans"))


def _stripped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
            last = -1
            for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
                runs += start > last
                if end > at:
                    kept.update(text[at:start])
                    removed += end - max(at, start)
                    at = end
                last = max(last, end)
            kept.update(text[at:])
            rows.append((len(text), removed, runs, kept.hexdigest()))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
        yield pd.concat([batch[["a", "b"]].reset_index(drop=True), out], axis=1)


def strip_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hot: int = HOT) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256), one row per row of ``docs``.

    ``n_spans`` counts the maximal removed runs, and ``kept_sha256`` is the hash of
    the bytes that stay, put together. A null text is empty. Rows equal in both columns are
    documents of their own, so they lose all strings of the full length.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keyed = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("a"), F.xxhash64(F.lit(1), id_col, text_col).alias("b"), content.alias("text")
    )
    found = keyed.where(F.length("text") >= LENGTH).select("a", "b", "text").mapInPandas(
        _marked, "a long, b long, start int, size int, mark long, passage long, places int"
    )
    marks = found.groupBy("mark").agg(
        F.count("*").alias("n"), F.sum("places").alias("places"), F.min("passage").alias("low"), F.max("passage").alias("high")
    ).where("places > 1").select("mark", "n", (F.col("n") > 1).alias("several"), (F.col("low") == F.col("high")).alias("equal"))
    folder = work_dir(spark, "passages")
    found.drop("places").join(marks, "mark").write.parquet(folder)
    found = spark.read.parquet(folder)
    whole = F.col("several") & F.col("equal")

    texts = keyed.groupBy("a", "b").agg(F.first("text").alias("text"))
    differing = found.where(~whole)
    wanted = differing.groupBy("mark", "passage").agg(
        F.count("*").alias("copies"), F.max(F.col("n") > hot).alias("hot"), F.min(F.struct("a", "b", "start", "size")).alias("at")
    ).select("mark", "passage", "copies", "hot", "at.*")
    pieces = wanted.join(texts, ["a", "b"]).select(
        "mark", "passage", "copies", "hot", "size", F.substring("text", F.col("start") + 1, F.col("size")).alias("text")
    )
    spans = (
        pieces.where("not hot").select("mark", "passage", "copies", "text").repartition("mark").sortWithinPartitions("mark")
        .mapInPandas(_compared, f"mark long, passage long, spans {_SPANS}")
    )
    if not differing.where(F.col("n") > hot).isEmpty():
        spans = spans.unionByName(_hot_spans(pieces.where("hot")))
    part = F.explode("spans").alias("span")
    removed = found.where(whole).select(
        "a", "b", F.struct("start", (F.col("start") + F.col("size")).alias("end")).alias("span")
    ).unionByName(
        differing.join(spans, ["mark", "passage"]).select("a", "b", "start", part).select(
            "a", "b", F.struct((F.col("start") + F.col("span.start")).alias("start"), (F.col("start") + F.col("span.end")).alias("end")).alias("span")
        )
    ).groupBy("a", "b").agg(F.collect_set("span").alias("spans"))
    results = texts.join(removed, ["a", "b"], "left").mapInPandas(
        _stripped, "a long, b long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    return keyed.select("id", "a", "b").join(results, ["a", "b"]).select(
        F.col("id").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 200 bytes leaves of every document."""
    return strip_repeats(read_documents(spark, tables_dir))
