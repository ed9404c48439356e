"""Packing tokenised documents into fixed-length training sequences.

Documents are encoded once, where they lie. Only (document, piece, length) rows
are then dealt to packing tasks. Each task packs its pieces online, in one pass,
with a fixed number of open sequences: a piece goes to the open sequence that it
leaves with the least free space. The open sequences are found through a bitset
keyed by free space, so the best fit is one shift and one lowest-set-bit. When
a new sequence would exceed the number of open ones, the fullest is closed.
Pieces arrive longest first, which leaves the short ones to fill the gaps.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain
from string import punctuation
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm.rows import content_key, read_documents

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 2048
TOKENIZER = "word_bpe_49k.json"

# Encoded words that a Python worker remembers before it starts afresh.
_REMEMBERED_WORDS = 1_000_000


def only_letters(word: str) -> bool:
    """Whether a word is made of letters, also when it is normalised and in lower case, which can part marks from letters."""
    return word.isalpha() and (word.isascii() or normalize("NFC", word).lower().isalpha())


class WordEncoder:
    """Encodes texts word by word, with a memory of words seen before.

    Only for tokenizers that drop white space, never join what it separates, take
    letters apart from signs, and ignore case. Then a text's ids are those of its
    words, a word's those of its letters and its closing signs, one after the
    other. Ids are little-endian unsigned 32-bit bytes.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # Words of plain letters have nothing to be normalised or split.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer, self.plain.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.WhitespaceSplit()
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        for start in range(0, len(words), 10_000):
            part = words[start : start + 10_000]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            self._remember(part, np.fromiter(chain.from_iterable(ids), "<u4"), accumulate(map(len, ids)))

    def _learn_letters(self, words: list[str], tokenizer) -> None:
        """Words that the tokenizer doesn't split are encoded as one text, which takes less time than one text each."""
        for start in range(0, len(words), 1_000):
            part = words[start : start + 1_000]
            found = tokenizer.encode(" ".join(part), add_special_tokens=False)
            lengths = np.bincount(np.array(found.word_ids, dtype="int64"), minlength=len(part))
            if len(lengths) == len(part):
                self._remember(part, np.array(found.ids, dtype="<u4"), lengths.cumsum().tolist())
            else:
                self._learn(part)

    def _remember(self, words: list[str], ids: np.ndarray, ends: Iterable[int]) -> None:
        """``ids`` has those of all words, one after the other; ``ends`` tells where each word's end."""
        joined, places = ids.tobytes(), [4 * n for n in ends]
        self.known.update(zip(words, map(joined.__getitem__, map(slice, [0, *places], places))))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > _REMEMBERED_WORDS:
            self.known = {}
        known, split = self.known, [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(known)
        closed = {}
        for word in new:
            letters = word.rstrip(punctuation)
            # A word may hold the name of a special token, <|...|>, which stays whole.
            if letters != word and only_letters(letters):
                closed[word] = letters, word[len(letters) :]
        parts = new.difference(closed).union(chain.from_iterable(closed.values())).difference(known)
        letters = {w for w in parts if only_letters(w)}
        plain = {w for w in letters if w.isascii()}
        self._learn_letters(list(plain), self.plain)
        self._learn_letters(list(letters - plain), self.tokenizer)
        self._learn(list(parts - letters))
        for word, (letters, signs) in closed.items():
            known[word] = known[letters] + known[signs]
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """(id, key, piece, start, length, ids_crc32): every document's ids, ended by id 0, cut where they exceed ``capacity``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = []
                for doc, a, b, ids in zip(part["id"], part["a"], part["b"], encoder.encode(part["text"].tolist())):
                    ids += b"\0\0\0\0"
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((doc, a, b, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                yield pd.DataFrame(rows, columns=["id", "a", "b", "piece", "start", "length", "ids_crc32"]).astype({"id": part["id"].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(
        F.col(id_col).alias("id"), content_key(id_col, text_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text")
    ).select("id", "key.a", "key.b", "text")
    return narrow.mapInPandas(cut, f"id {kind}, a long, b long, piece int, start long, length long, ids_crc32 long")


class BestFit:
    """Bounded-space online best fit: at most ``open_bins`` bins stay open at a time."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.free_sizes = 0  # bit n is set when an open bin has n places free
        self.bins: dict[int, list[int]] = {}  # free places -> open bins
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        same = self.bins[free]
        number = same.pop()
        if not same:
            self.free_sizes &= ~(1 << free)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset) for the next item, of 1 to ``capacity`` places."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open >= self.open_bins:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)  # the fullest is closed
            free, number = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            self.bins.setdefault(left, []).append(number)
            self.free_sizes |= 1 << left
            self.open += 1
        return number, self.capacity - free


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   open_sequences: int = OPEN_SEQUENCES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    ``start`` is the piece's place in its document, ``offset`` its place in the
    sequence; sequences have no gaps. A document is cut only when it is longer
    than a sequence. An empty or null text is one piece holding only the end id.
    Repeated rows are packed once each.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = BestFit(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [packer.place(n) for n in batch["length"].tolist()]
            number, offset = zip(*placed) if placed else ((), ())
            yield batch.drop(columns=["a", "b"]).assign(
                sequence_id=np.array(number, dtype="int64") + first, offset=np.array(offset, dtype="int64")
            )

    pieces = tokenised_pieces(docs, tokenizer_path, capacity, id_col, text_col)
    # Ordered by content, so that a repeated task gives the same sequences. Lengths come mixed: short pieces are at
    # hand to fill the sequences of long ones before those are closed, however many pieces a task has.
    dealt = pieces.repartition("a", "b", "piece").sortWithinPartitions("a", "b", "piece")
    kind = docs.schema[id_col].dataType.simpleString()
    packed = dealt.mapInPandas(
        pack, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_documents(spark, tables_dir), path)
