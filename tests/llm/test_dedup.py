"""Exact and near de-duplication against brute force."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tributary.llm import exact_dedup, simhash
from tributary.llm.components import components

DOCS = "doc_id long, text string, lang string, sha string, copies int"  # the last two clash with names used inside
ROWS = [(3, "same", "en", "x", 1), (1, "same", "en", "x", 2), (2, "Same", "en", None, 3), (4, None, None, None, None),
        (5, "", "en", "y", 5), (6, "only one", "de", "y", 6), (6, "only one", "de", "y", 6), (None, "same", "en", "z", 7),
        (None, "nobody's", "en", "z", 8)]


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_copies_are_marked_as_by_brute_force(spark, keep, best):
    groups = defaultdict(list)
    for row in ROWS:
        groups[row[1] or ""].append(row[0])
    want = []
    for doc_id, text, *_ in ROWS:
        ids = groups[text or ""]
        kept = best((i for i in ids if i is not None), default=None)
        want.append((doc_id, kept, len(ids), doc_id == kept, hashlib.sha256((text or "").encode()).hexdigest()))
    got = exact_dedup.mark_copies(spark.createDataFrame(ROWS, DOCS).repartition(5), keep).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_one_row_of_each_text_stays_as_it_was(spark, tmp_dir):
    spark.createDataFrame(ROWS, DOCS).write.parquet(f"{tmp_dir}/docs")
    docs = spark.read.parquet(f"{tmp_dir}/docs")
    left = exact_dedup.drop_copies(docs)
    assert left.schema == docs.schema
    assert sorted(map(tuple, left.collect()), key=str) == sorted(
        {ROWS[i] for i in (1, 2, 3, 5, 8)}, key=str)
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_repeated_rows_with_a_map_are_dropped(spark, tmp_dir):
    rows = [(1, "same", {"a": 1}), (1, "same", {"a": 2}), (2, "same", None), (3, "other", {})]
    spark.createDataFrame(rows, "doc_id long, text string, extra map<string,int>").write.parquet(f"{tmp_dir}/docs")
    left = exact_dedup.drop_copies(spark.read.parquet(f"{tmp_dir}/docs")).collect()
    assert sorted(r["doc_id"] for r in left) == [1, 3]


def test_fingerprint_follows_its_definition():
    def slow(text, words):
        found = text.encode().lower().split()
        shingles = [b" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", " \t", "One", "one two three", "a b c d e f g a b c d", "Ähnlich ÄHNLICH x y z", "w " * 500):
        assert simhash.fingerprint(text.encode()) % 2**64 == slow(text, 4)
    assert simhash.fingerprint(None) == 0


@pytest.mark.parametrize("bucket", [4096, 16])  # the small one forces buckets to be cut again and again
def test_near_links_connect_what_all_pairs_would(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    random.seed(1)
    centres = [random.getrandbits(64) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 6))) for c in centres for _ in range(12)})
    near = np.bitwise_count(np.array(prints, np.uint64)[:, None] ^ np.array(prints, np.uint64)) <= 4
    want = np.arange(len(prints))
    while (new := np.array([want[row].min() for row in near])).tolist() != want.tolist():
        want = new
    signed = [(p - 2**64 if p >> 63 else p, i) for i, p in enumerate(prints)]
    found = components(simhash.near_links(spark.createDataFrame(signed, "print long, id long"))).collect()
    got = {r["node"]: r["component"] for r in found}
    assert [got.get(i, i) for i in range(len(prints))] == want.tolist()


def ball(bits):
    """All fingerprints within so many bits of a centre, but for those with a single one."""
    centre = 0x0123456789ABCDEF
    return [centre ^ sum(1 << b for b in chosen) for n in (0, *range(2, bits + 1)) for chosen in combinations(range(63), n)]


def test_a_dense_group_is_found_at_once():
    prints = np.sort(np.array([*ball(3), 0, 0b11111], np.uint64))
    root = simhash.near_roots(prints, np.array([0]), np.array([len(prints)]), 4)
    far = [prints.tolist().index(p) for p in (0, 0b11111)]
    assert root[far].tolist() == far and len(set(np.delete(root, far).tolist())) == 1


@pytest.mark.parametrize("bucket, bits", [(1 << 17, 3), (400, 2)])  # one cut and five
def test_a_dense_group_is_one_component(spark, monkeypatch, bucket, bits):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    prints = [*ball(bits), 8, 9]
    rows = spark.createDataFrame([(p, p) for p in prints], "print long, id long")
    got = {r["node"]: r["component"] for r in components(simhash.near_links(rows)).collect()}
    least = min(prints[:-2])
    assert got == {p: least for p in prints[:-2] if p != least} | {9: 8}


def test_one_document_of_each_near_group_stays(spark, tmp_dir):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(2, text), (1, text + " end"), (3, text.upper()), (4, "something else entirely"), (5, None), (6, " "), (None, text)]
    spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, print string").write.parquet(f"{tmp_dir}/docs")
    docs = spark.read.parquet(f"{tmp_dir}/docs")
    groups = {r["doc_id"]: r["component"] for r in simhash.near_groups(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, None: 1}
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {1, 4, 5, None}
    assert simhash.near_groups(docs.limit(0)).count() == 0


def test_rows_without_an_id_do_not_link_unrelated_documents(spark):
    texts = [" ".join(f"{word}{i}" for i in range(400)) for word in ("right", "apple")]
    rows = [(i, text) for i, text in enumerate(texts, 1)] + [(None, text + " end") for text in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = simhash.near_groups(docs).collect()
    assert len({r["print"] for r in groups}) == 4
    assert sorted((r["doc_id"] or 0, r["component"]) for r in groups) == [(0, 1), (0, 2), (1, 1), (2, 2)]
    assert simhash.drop_near_copies(docs).count() == 4


def test_a_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}
