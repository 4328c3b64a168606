"""Ranked lexical search turned round: documents stream past an index of the search items.

Only the items are indexed: each of their terms lists the items that hold it. That
index is broadcast, in blocks of bounded size when there are many items. Every
document's term counts run through it, which scores the document for all items at
once. A task keeps the best documents of each item in a small heap, and the heaps
of all tasks are merged. So the corpus is read but never indexed, sorted or shuffled.

A term is a run of ASCII letters and digits and of any other characters beyond
ASCII; only A-Z are lower-cased. Scores are BM25-like and use whole numbers, so
they are the same on every machine and for every partitioning.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heapreplace
from importlib import resources
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import documents

BEST = 10
#: Terms, counted once an item, and items that one broadcast index holds; one item more may fit in.
BLOCK_TERMS = 1 << 20
BLOCK_ITEMS = 1 << 13
#: Scores that are added up at once, and bytes of a text that are split at once.
CELLS = 1 << 20
PIECE = 1 << 20
NO_ID = 2**63 - 1
DOCUMENTS, TERMS = -1, -2  # keys of the corpus totals among those of the terms

FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of bounded size."""
    text = (text or b"").translate(FOLD)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


@dataclass
class Index:
    """Search items by term: those that hold term t are ``holders[starts[t]:starts[t + 1]]``."""

    items: list[str | None]
    terms: dict[bytes, int]
    starts: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, held: list[tuple[str | None, set[bytes]]]) -> Index:
        pairs = sorted((term, item) for item, (_, found) in enumerate(held) for term in found)
        sizes = Counter(term for term, _ in pairs)
        return cls([item for item, _ in held], {term: i for i, term in enumerate(sizes)},
                   np.concatenate(([0], np.cumsum(list(sizes.values()), dtype=np.int64))),
                   np.array([item for _, item in pairs], np.int64))

    def count(self, text: bytes | None) -> tuple[int, Counter[int]]:
        """How many terms a text has, and how often it has each of the index."""
        total, found, get = 0, Counter(), self.terms.get
        for some in terms(text):
            total += len(some)
            found.update(map(get, some))
        found.pop(None, None)
        return total, found


def item_blocks(items: DataFrame) -> Iterator[Index]:
    """Indexes that together hold all ``items`` (item_id, text); rows of one item_id are one item."""
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).sort("item_id").toLocalIterator()
    held, size = [], 0
    for item, same in groupby(rows, key=lambda r: r[0]):
        found = {term for row in same for some in terms(row[1]) for term in some}
        held.append((item, found))
        size += len(found)
        if size >= BLOCK_TERMS or len(held) >= BLOCK_ITEMS:
            yield Index.of(held)
            held, size = [], 0
    if size:
        yield Index.of(held)


def corpus_counts(docs: DataFrame, index: Index) -> dict[int, int]:
    """Documents that hold each term of the index, documents with any term, and all terms of the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                total, held = shared.value.count(text)
                found.update(held.keys())
                found[DOCUMENTS] += total > 0
                found[TERMS] += total
        yield pd.DataFrame({"term": list(found), "n": list(found.values())}, dtype="int64")

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "term long, n long")
    return dict(map(tuple, counted.groupBy("term").agg(F.sum("n")).collect()))  # at most one row a term of the index


class Best:
    """The documents with the highest scores of each item, equal scores by ascending id."""

    def __init__(self, index: Index, weights: np.ndarray, k: int):
        self.index, self.weights, self.k = index, weights, k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in index.items]
        self.floor = np.ones(len(index.items), np.int64)  # a lower score can't enter the heap

    def add(self, ids: list[int], found: list[tuple[int, Counter[int]]]) -> None:
        """Take in documents: for each its id, its length norm and its counts of the index's terms."""
        sizes = [len(counts) for _, counts in found]
        term = np.fromiter((t for _, counts in found for t in counts), np.int64, sum(sizes))
        times = np.fromiter((n for _, counts in found for n in counts.values()), np.int64, sum(sizes))
        norm = np.repeat(np.array([m for m, _ in found], np.int64), sizes)
        value = self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm))
        first = self.index.starts[term]
        holders = self.index.starts[term + 1] - first
        place = np.arange(holders.sum()) + np.repeat(first - np.cumsum(holders) + holders, holders)
        row = np.repeat(np.repeat(np.arange(len(ids)), sizes), holders)
        scores = np.zeros((len(ids), len(self.heaps)), np.int64)
        np.add.at(scores.reshape(-1), row * len(self.heaps) + self.index.holders[place], np.repeat(value, holders))
        for doc, item in zip(*(x.tolist() for x in np.nonzero(scores >= self.floor)), strict=True):
            heap, entry = self.heaps[item], (int(scores[doc, item]), -ids[doc])
            if len(heap) < self.k:
                heappush(heap, entry)
            elif entry > heap[0]:
                heapreplace(heap, entry)
            if len(heap) == self.k:
                self.floor[item] = heap[0][0]

    def rows(self) -> pd.DataFrame:
        found = [(item, -doc, score) for item, heap in zip(self.index.items, self.heaps, strict=True) for score, doc in heap]
        return pd.DataFrame(found, columns=["item_id", "doc_id", "score"])


def _search_block(docs: DataFrame, index: Index, k: int) -> DataFrame:
    """The best ``k`` documents of each item of the index in each task."""
    counts = corpus_counts(docs, index)
    n_docs, n_terms = counts.get(DOCUMENTS, 0), counts.get(TERMS, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1)))
                        for t in range(len(index.terms))], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, weights = shared.value
        best, ids, found = Best(index, weights, k), [], []
        for batch in batches:
            for doc, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                total, held = index.count(text)
                if held:
                    ids.append(doc)
                    found.append((10 + 90 * total * n_docs // n_terms, held))
                if len(ids) * len(index.items) >= CELLS:
                    best.add(ids, found)
                    ids, found = [], []
        best.add(ids, found)
        yield best.rows()

    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInPandas(search, "item_id string, doc_id long, score long"))


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each item; heaps are merged in 64 groups an item before they all meet."""
    order = [F.desc("score"), F.asc("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    for by in (["item_id", group], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)
    return found


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that fit each of ``items`` (item_id, text) best.

    Returns item_id, rank (from 1), doc_id and score. Only documents that share
    a term with the item count, so an item can have fewer than ``k`` rows or
    none. Equal scores are ranked by ascending doc_id, rows without an id last.
    Null and empty texts have no terms. Very long texts are read whole, piece
    by piece. Repeated rows of ``docs`` are ranked one by one; rows of ``items``
    with one item_id, also null, are one item. Other columns are ignored, and an
    empty table on either side gives an empty result.
    """
    kind = dict(items.dtypes)["item_id"]
    found: DataFrame | None = None
    for index in item_blocks(items):
        block = _search_block(docs, index, k)
        found = block if found is None else found.union(block)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id string, doc_id long, score long")
    return _merged(found, k).select(F.col("item_id").cast(kind).alias("item_id"), F.col("rank").cast("int").alias("rank"),
                                    F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item, over the whole corpus."""
    return search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def reference_sql() -> str:
    """What ``benchmark_matches`` returns, as SQL (DuckDB dialect)."""
    return resources.files(__package__).joinpath("benchmark_matches.sql").read_text(encoding="utf-8")
