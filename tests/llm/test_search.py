"""Ranked search against its reference SQL and against brute force."""

import math
import os
import re
from collections import Counter

import duckdb
import pytest

from tributary.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counts = [(doc, Counter(found_terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in found_terms(text)}
        scores = []
        for doc, c in counts:
            norm = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in wanted & c.keys())
            if score:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return sorted(out, key=str)


DOCS = [(i, f"the {'rare ' * (i % 5)}word{i % 7} of Ärger{i % 3}-x {'filler ' * (i % 11)}") for i in range(60)]
DOCS += [(70, None), (71, ""), (72, "--- !"), (None, "rare word1"), (5, "rare rare"), (5, "rare rare"), (80, "ärger0 ÄRGER0 " * 3000)]
ITEMS = [(1, "Rare word1, word2!"), (2, "the of"), (3, None), (4, "nowhere else"), (None, "filler Ärger0"), (1, "of"), (2, "THE of")]


@pytest.mark.parametrize("block", [1 << 20, 3])  # the small one cuts items, scores and texts into blocks
def test_search_is_that_of_brute_force(spark, monkeypatch, block):
    for name in ("BLOCK_TERMS", "CELLS", "PIECE"):
        monkeypatch.setattr(ranked_search, name, block)
    docs = spark.createDataFrame([(*d, 0, "x") for d in DOCS], "doc_id long, text string, score int, item_id string").repartition(5)
    items = spark.createDataFrame([(*i, 0) for i in ITEMS], "item_id int, text string, doc_id int")
    got = ranked_search.search(docs, items, 4)
    assert got.dtypes[0] == ("item_id", "int")
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(DOCS, ITEMS, 4)


def test_empty_tables_give_no_matches(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id int, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_benchmark_matches_are_those_of_the_reference_sql(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    with duckdb.connect() as db:
        for table in ("documents", "benchmark"):
            db.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        want = db.execute(ranked_search.reference_sql()).fetchall()
    got = [tuple(r) for r in ranked_search.benchmark_matches(spark, folder).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)
