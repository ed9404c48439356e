"""Log-probabilities of texts under a word model that can spell any word.

Training documents give a count for every word. A seen word has its share of
the counts, less half a count; what that frees goes to spelling: the word's
marginal probability over all its segmentations into pieces of an existing
vocabulary, found by forward recursion in log space. Piece probabilities are
learned from the distinct training words.

The frequent words, at most ``FREQUENT``, are sent to all tasks; the rest of
each document's words are joined to the full table, so every word is scored
exactly.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.llm.lattice import PieceLattice, vocabulary
from clickscore.llm.rows import content_key, read_documents
from clickscore.session import checkpoint_root

MODEL = "piece_bpe_32k.model"
FREQUENT = 200_000


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: Counter = Counter()
    other: set = set()
    flush = lambda: pd.DataFrame(
        [(w.decode(), n) for w, n in seen.items()] + [(w.decode(), 0) for w in other if w not in seen], columns=["word", "n"]
    )
    for batch in batches:
        for text, held_out in zip(batch["text"], batch["held_out"]):
            if held_out:
                other.update(_words(text))
            else:
                seen.update(_words(text))
            if len(seen) + len(other) > 300_000:
                yield flush()
                seen, other = Counter(), set()
    yield flush()


def _best_pieces(model_path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        model, found = SentencePieceProcessor(model_file=model_path), Counter()
        for batch in batches:
            for start in range(0, len(batch), 10_000):
                for ids in model.encode(batch["word"].iloc[start : start + 10_000].tolist(), num_threads=1):
                    found.update(ids)
        yield pd.DataFrame(found.items(), columns=["piece", "n"])

    return run


def _spelling(model_path: str, counts: dict[int, int], n_words: int):
    """Log marginal of each word under pieces with the given counts; ending a word is a choice like a piece."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, first_byte = vocabulary(model_path)
        total = sum(counts.values()) + 0.1 * (len(ids) + 256) + n_words + 1
        pieces = {p: (i, math.log((counts.get(i, 0) + 0.1) / total)) for p, i in ids.items()}
        lattice, stop = PieceLattice(pieces, first_byte, math.log(0.1 / total)), math.log((n_words + 1) / total)
        for batch in batches:
            yield batch.assign(spelled=lattice.of((" " + batch["word"]).tolist()).log_marginals + stop)

    return run


def score_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                    frequent: int = FREQUENT) -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per row of ``docs``.

    A text's tokens are its words and one end. ``base_score`` is a smoothed word
    model's log10 probability for comparison. Documents whose id's CRC-32 is
    divisible by ten are scored but not learned from. A null id counts as
    empty text; a null text has only the end.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    held_out = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 10 == 0
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"), content_key(id_col, text_col).alias("key"))
    rows = rows.select("id", "text", "held_out", "key.a", "key.b")

    words = (
        rows.select("text", "held_out").mapInPandas(_count, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    )
    ends = rows.where("NOT held_out").count()
    known = words.where("n > 0")
    n_words, n_tokens = known.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    pieces = known.select("word").mapInPandas(_best_pieces(model_path), "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = {r.piece: r.n for r in pieces.collect()}  # one row per piece of the vocabulary at most

    size, distinct = n_tokens + ends, n_words + (ends > 0)
    freed = max(0.5 * n_words, 0.5) / (size + 0.5)
    base = F.log10((F.col("n") + 0.1) / (size + 0.1 * (distinct + 1)))
    score = F.log10(F.greatest(F.col("n") - 0.5, F.lit(0.0)) / (size + 0.5) + freed * F.exp("spelled"))
    # A spelled probability may be too small for a double; then its logarithm is taken term by term.
    score = F.when((F.col("n") == 0) | (F.col("spelled") < -600), F.lit(math.log10(freed)) + F.col("spelled") / math.log(10)).otherwise(score)
    score = F.when((F.col("n") > 0) & (F.col("spelled") < -600), F.log10((F.col("n") - 0.5) / (size + 0.5))).otherwise(score)
    table = (
        words.mapInPandas(_spelling(model_path, counts, n_words), "word string, n long, spelled double")
        .select("word", (F.col("n") > 0).cast("long").alias("known"), base.alias("base"), score.alias("score"), "n").checkpoint()
    )
    top = spark.sparkContext.broadcast({
        r.word.encode(): (r.known, r.base, r.score) for r in table.orderBy(F.desc("n"), "word").limit(frequent).toLocalIterator()
    })
    end_base = math.log10((ends + 0.1) / (size + 0.1 * (distinct + 1)))
    end_score = math.log10((ends + 0.5) / (size + 0.5))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent_words = top.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, out = batch.iloc[at : at + 1000], []
                for text in part["text"]:
                    own = _words(text)
                    known, base_sum, score_sum, rare = int(ends > 0), end_base, end_score, []
                    for w in own:
                        found = frequent_words.get(w)
                        if found:
                            known, base_sum, score_sum = known + found[0], base_sum + found[1], score_sum + found[2]
                        else:
                            rare.append(w.decode())
                    out.append((len(own) + 1, known, base_sum, score_sum, rare))
                sums = pd.DataFrame(out, columns=["n_tokens", "known0", "base0", "score0", "rare"], index=part.index)
                yield pd.concat([part.drop(columns="text"), sums], axis=1)

    partial = rows.mapInPandas(
        look_up, f"id {kind}, held_out boolean, a long, b long, n_tokens long, known0 long, base0 double, score0 double, rare array<string>"
    )
    # The first entry stands for the document itself; no word has a space, so it meets nothing in the join.
    own = F.concat(F.lit(" "), F.col("a").cast("string"), F.col("b").cast("string"))
    spread = partial.select(
        "id", "held_out", "a", "b", "n_tokens", "known0", "base0", "score0", F.posexplode(F.concat(F.array(own), "rare")).alias("pos", "word")
    )
    first = lambda c: F.when(F.col("pos") == 0, F.col(c)).otherwise(0)
    totals = (
        spread.join(table.drop("n"), "word", "left").groupBy("id", "held_out", "a", "b", "n_tokens").agg(
            F.sum((F.col("pos") == 0).cast("long")).alias("copies"),
            *(F.sum(first(f"{c}0") + F.coalesce(c, F.lit(0))).alias(c) for c in ("known", "base", "score")),
        )
    )
    # Rows that repeat an id and text were summed together.
    return totals.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"), (F.col("base") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"),
    ).drop("copy")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a model of the others."""
    return score_documents(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
