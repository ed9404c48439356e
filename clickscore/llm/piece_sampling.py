"""Sampled subword segmentations of texts, and lossless decoding.

Each word (with the space before it) is cut into vocabulary pieces at random,
by forward filtering and backward sampling over the lattice of all its
segmentations. The draws are seeded by the row's key, so a repeated run gives
the same ids. White space, control characters and characters outside the
vocabulary are kept, as pieces or as bytes, so decoding gives back the text.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickscore.llm.lattice import PieceLattice, vocabulary
from clickscore.llm.rows import read_documents

MODEL = "piece_bpe_32k.model"
_WORDS = re.compile(r" ?[^ \n]+|[ \n]")
_PORTION = 200_000


@lru_cache(maxsize=1)
def ranked_lattice(path: str) -> PieceLattice:
    """Pieces weighted by rank: the model's scores only order them, so the n-th gets a share of 1/n (Zipf's law)."""
    ids, first_byte = vocabulary(path)
    total = math.log(sum(1 / n for n in range(1, len(ids) + 257)))
    ranked = sorted(ids, key=ids.get)
    pieces = {p: (ids[p], -math.log(n) - total) for n, p in enumerate(ranked, 1)}
    return PieceLattice(pieces, first_byte, -math.log(len(ids) + 256) - total)


def encode(texts: list[str], keys: list[str], lattice: PieceLattice) -> list[np.ndarray]:
    """The piece ids of each text. Every word takes its draws from the text's key and its own place."""
    own = [_WORDS.findall(t) for t in texts]
    sizes = [len(w) for w in own]
    known = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(own)))}
    if not known:
        return [np.empty(0, np.int32) for _ in texts]
    words = np.fromiter(map(known.__getitem__, chain.from_iterable(own)), np.int64, sum(sizes))
    bounds = np.cumsum([0, *sizes])
    seeds = np.array([zlib.crc32(k.encode()) << 32 for k in keys], np.uint64)
    places = np.arange(len(words)) - np.repeat(bounds[:-1], sizes)
    entry, ids = lattice.spelled(*lattice.of(list(known)).sample(words, np.repeat(seeds, sizes) + places.astype(np.uint64)))
    return np.split(ids.astype(np.int32), entry.searchsorted(bounds[1:-1]))


def _portions(texts: list[str]) -> Iterator[slice]:
    """Runs of texts with about ``_PORTION`` characters each; a longer text is on its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _PORTION:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


@lru_cache(maxsize=1)
def piece_bytes(path: str) -> dict[int, bytes]:
    """The UTF-8 bytes that each id stands for."""
    plain, first_byte = vocabulary(path)
    return {first_byte + b: bytes([b]) for b in range(256)} | {i: p.encode() for p, i in plain.items()}


def decode(ids: list[int], path: str) -> str:
    return b"".join(map(piece_bytes(path).__getitem__, ids)).decode("utf-8", "surrogatepass")


def sampled_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_pieces, piece_ids, text_sha256), one row per row of ``docs``. Null and empty texts have no pieces.

    ``text_sha256`` is of the text that the pieces decode to, as UTF-8 in lowercase hex.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, spelling = ranked_lattice(model_path), piece_bytes(model_path).__getitem__
        for batch in batches:
            for own in _portions(batch["text"].tolist()):
                part = batch.iloc[own]
                ids = encode(part["text"].tolist(), part["key"].tolist(), lattice)
                hashes = [hashlib.sha256(b"".join(map(spelling, i.tolist()))).hexdigest() for i in ids]
                yield pd.DataFrame({"id": part["id"], "n_pieces": [len(i) for i in ids], "piece_ids": ids, "text_sha256": hashes})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_col}` AS id", f"coalesce(CAST(`{id_col}` AS STRING), '') AS key", f"coalesce(`{text_col}`, '') AS text")
    return rows.mapInPandas(run, f"id {kind}, n_pieces long, piece_ids array<int>, text_sha256 string").withColumnRenamed("id", id_col)


def decoded_texts(encoded: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its piece ids in ``text_col``. Null ids have a null text.

    Ids cut off within a character leave a replacement character there.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = piece_bytes(model_path).__getitem__
        for batch in batches:
            texts = [None if ids is None else b"".join(map(of, ids.tolist())).decode("utf-8", "replace") for ids in batch[ids_col]]
            yield batch.assign(**{text_col: texts})

    columns = [c for c in encoded.columns if c != text_col]
    schema = StructType([*(encoded.schema[c] for c in columns), StructField(text_col, StringType())])
    return encoded.select(*(F.col(f"`{c}`") for c in columns)).mapInPandas(run, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and the SHA-256 of the text that it decodes to."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return sampled_pieces(read_documents(spark, tables_dir), model_path)
