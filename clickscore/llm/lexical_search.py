"""Exact ranked search by words, with sketches that spare most of the scoring.

A document scores the sum, over the query's terms it holds, of the term's weight
times its impact in the document, which grows with the term's count and shrinks
with the document's length (BM25 in whole numbers).

Every document's impacts are hashed to ``WIDTH`` coordinates, each of which
keeps the largest. Looking a query up there gives an upper bound of its score, and one
matrix product gives the bounds of many documents for many queries. For each query,
documents are then scored exactly in descending order of their bounds, until the bound
is below the worst score on the query's list. The lists of all tasks are merged at
the end, so the result is exact whatever the sketches hold.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscore.llm.rows import read_documents

TOP = 10
WIDTH = 1024
BLOCK_CHARS = 4_000_000  # query text that every task holds at once; more queries take more passes
_GROUP_BYTES = 4_000_000
_GROUP_DOCS = 1024

# Letters A-Z in lower case; other ASCII than letters and digits separates terms.
_FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLDED).split()


def impact(count, length_part):
    return 1_000_000_000 * count // (1000 * count + 8 * length_part)


class Corpus:
    """Totals of the corpus, and the weights of the terms that occur in it."""

    def __init__(self, documents: int, total_terms: int, holding: dict[bytes, int]):
        self.documents, self.total_terms = documents, total_terms
        self.weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}

    def length_part(self, length: int) -> int:
        return 10 + 90 * length * self.documents // self.total_terms


def _counted(vocabulary: frozenset[bytes]):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents, total, holding = 0, 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                found = terms(text)
                documents += bool(found)
                total += len(found)
                holding.update(vocabulary.intersection(found))
        rows = [(None, documents, total), *((t, n, 0) for t, n in holding.items())]
        yield pd.DataFrame(rows, columns=["term", "documents", "total"])

    return count


def corpus_statistics(texts: DataFrame, vocabulary: frozenset[bytes]) -> Corpus:
    """Counts over all rows of ``texts`` (text), with document counts for the terms of ``vocabulary``."""
    rows = (
        texts.select("text").mapInPandas(_counted(vocabulary), "term binary, documents long, total long")
        .groupBy("term").agg(F.sum("documents"), F.sum("total")).collect()
    )
    counts = {None if t is None else bytes(t): (n, total) for t, n, total in rows}
    documents, total = counts.pop(None, (0, 0))
    return Corpus(documents, total, {t: n for t, (n, _) in counts.items()})


class Searcher:
    """The best documents for each query among those shown to it."""

    def __init__(self, queries: list[list[bytes]], corpus: Corpus, top: int = TOP, width: int = WIDTH):
        self.corpus, self.top, self.width = corpus, top, width
        self.queries = [[(t, w) for t in set(q) if (w := corpus.weights.get(t, 0))] for q in queries]
        self.lookup = np.zeros((width, len(queries)))
        for i, query in enumerate(self.queries):
            for term, weight in query:
                self.lookup[hash(term) % width, i] += weight
        # Per query: (-score, id is null, id), best first.
        self.best: list[list[tuple[int, bool, object]]] = [[] for _ in queries]

    def _sketches(self, counts: list[Counter], lengths: list[int]) -> np.ndarray:
        """The largest impact per coordinate; within a document it belongs to the largest count."""
        sizes = [len(c) for c in counts]
        at = np.fromiter((hash(t) % self.width for c in counts for t in c), np.int64, sum(sizes))
        at += np.repeat(np.arange(len(counts)), sizes) * self.width
        count = np.fromiter((n for c in counts for n in c.values()), np.int64, len(at))
        largest = np.zeros(len(counts) * self.width, np.int64)
        np.maximum.at(largest, at, count)
        return impact(largest.reshape(len(counts), self.width), np.array(lengths, np.int64)[:, None])

    def show(self, ids: list, counts: list[Counter]) -> None:
        """Takes in documents, given as ids and term counts."""
        lengths = [self.corpus.length_part(sum(c.values())) for c in counts]
        bounds = self._sketches(counts, lengths) @ self.lookup
        for query, best, bound in zip(self.queries, self.best, bounds.T):
            floor = -best[-1][0] if len(best) == self.top else 1
            near = np.flatnonzero(bound >= floor)
            for i in near[np.argsort(-bound[near], kind="stable")].tolist():
                if len(best) == self.top and bound[i] < -best[-1][0]:
                    break
                score = sum(w * impact(n, lengths[i]) for t, w in query if (n := counts[i].get(t)))
                if score:
                    insort(best, (-score, ids[i] is None, ids[i] or 0))
                    del best[self.top :]


def _searched(queries: list[list[bytes]], corpus: Corpus, top: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        searcher = Searcher(queries, corpus, top)
        for batch in batches:
            ids, counts, size = [], [], 0
            for doc, text in zip(batch["id"], batch["text"]):
                found = Counter(terms(text))
                if found:
                    ids.append(None if doc is None else int(doc))
                    counts.append(found)
                    size += len(text)
                if size > _GROUP_BYTES or len(ids) == _GROUP_DOCS:
                    searcher.show(ids, counts)
                    ids, counts, size = [], [], 0
            if ids:
                searcher.show(ids, counts)
        rows = [(q, None if none else doc, -score) for q, best in enumerate(searcher.best) for score, none, doc in best]
        query, ids, scores = zip(*rows) if rows else ((), (), ())
        yield pd.DataFrame({"query": query, "id": pd.array(ids, "Int64"), "score": scores})

    return search


def top_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest scores for each item, equal scores by id.

    ``id_col`` holds whole numbers; null ids come last. Every row of ``docs`` is a
    document, also a repeated one. Rows of ``items`` that are equal in id and text
    are one item. Texts without terms, null ones included, neither match nor count. The
    items are taken in blocks of about ``BLOCK_CHARS`` characters, each with two passes
    over the documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).distinct()
    blocks = 1 + (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    results = [_block(texts, wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b), top) for b in range(blocks)]
    return reduce(DataFrame.unionByName, results).select(
        F.col("item").alias(item_id), "rank", F.col("id").alias(id_col), "score"
    )


def _block(texts: DataFrame, wanted: DataFrame, top: int) -> DataFrame:
    rows = wanted.collect()
    queries = [terms(r.text) for r in rows]
    corpus = corpus_statistics(texts, frozenset(t for q in queries for t in q))
    # Ids go as text, because pandas would round large ones beside a null.
    found = texts.withColumn("id", F.col("id").cast("string")).mapInPandas(_searched(queries, corpus, top), "query int, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = texts.sparkSession.createDataFrame(
        [(i, r.item) for i, r in enumerate(rows)], f"query int, item {wanted.schema['item'].dataType.simpleString()}"
    )
    return ranked.join(F.broadcast(names), "query").select("item", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that score highest for each benchmark item."""
    return top_documents(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
