"""Near-duplicate detection by SimHash fingerprints and a binary-trie self-join.

A text's 64-bit fingerprint has a bit set where over half of its shingles'
hashes have it. Texts are near duplicates when their fingerprints differ in few
bits. Distinct fingerprints are joined with themselves in binary tries: pairs of
nodes descend together, count the bits in which they differ, and stop as soon as
the count passes the limit.

For a cluster the trie is cut into independent ones. With at most k differing
bits, two fingerprints agree on at least one of k + 1 disjoint groups of bits,
so each fingerprint goes to k + 1 buckets, one per group, and every pair within
the limit meets in some bucket. A bucket that doesn't fit in a task is cut again in
the same way along its free bits, without losing a pair.

Only groups are wanted, not all pairs. The tries are therefore joined with a limit of
one bit first, then of two and so on, and nodes whose fingerprints are all in one
group already don't descend any more. So dense groups of near copies, in which nearly
all pairs are within the limit, take little more time than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import documents, stored, unused
from tributary.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that one trie holds at most; larger buckets are cut.
BUCKET = 1 << 17
#: Rows whose tries are joined together.
BATCH = 4096
#: Node pairs that descend at once; the rest wait, so memory stays bounded.
FRONTIER = 1 << 20
NO_ID = 2**63 - 1


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text's word shingles, as a signed 64-bit number; 0 if it has no word."""
    tokens = (text or b"").lower().split()  # both look at ASCII only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(tokens) - words + 1, 1)
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 100_000):  # a very long text is counted in pieces
        stop = min(at + 100_000, last)
        ends_here = ends[at + words - 1:stop + words - 1] if len(tokens) >= words else ends[-1:]
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:stop].tolist(), ends_here.tolist(), strict=True)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


@cache
def _bit_groups(mask: int, groups: int) -> list[int]:
    """Cut the bits that ``mask`` (signed) leaves free into disjoint groups, each added to the mask."""
    free = [b for b in range(64) if not mask >> b & 1]
    cuts = [free[i * len(free) // groups:(i + 1) * len(free) // groups] for i in range(groups)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed((mask & (1 << 64) - 1) | sum(1 << b for b in cut)) for cut in cuts]


def trie_links(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int,
               root: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints within ``max_bits`` of each other, joined range by range.

    ``prints`` (unsigned) is sorted within each range and has no value twice
    there. A trie node is a range of fingerprints that agree so far; a pair of
    nodes carries the number of bits in which they differ. ``root`` names each
    fingerprint's group so far and may change between two results; pairs within
    one group are left out.
    """
    waiting = [(63, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while waiting:
        bit, al, ah, bl, bh, differ = waiting.pop()
        if len(al) > FRONTIER:
            half = len(al) // 2
            waiting += [(bit, *(x[part] for x in (al, ah, bl, bh, differ))) for part in (slice(half), slice(half, None))]
            continue
        borders = np.concatenate(([0], np.cumsum(root[1:] != root[:-1])))
        grouped = (root[al] == root[bl]) & (borders[al] == borders[ah - 1]) & (borders[bl] == borders[bh - 1])
        single = (ah - al == 1) & (bh - bl == 1)
        leaves = single & ~grouped
        if leaves.any():
            a, b = al[leaves], bl[leaves]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            yield a[near], b[near]
        go = ~single & ~grouped
        if bit < 0 or not go.any():
            continue
        al, ah, bl, bh, differ = (x[go] for x in (al, ah, bl, bh, differ))
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        am, bm = ah - (ones[ah] - ones[al]), bh - (ones[bh] - ones[bl])
        cross = al != bl  # of a node with itself, the two mixed pairs are one
        children = [(al, am, bl, bm, differ), (am, ah, bm, bh, differ), (al, am, bm, bh, differ + 1),
                    (am[cross], ah[cross], bl[cross], bm[cross], differ[cross] + 1)]
        al, ah, bl, bh, differ = (np.concatenate(x) for x in zip(*children, strict=True))
        alive = (al < ah) & (bl < bh) & (differ <= max_bits)
        waiting.append((bit - 1, *(x[alive] for x in (al, ah, bl, bh, differ))))


def near_roots(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the first one that steps of at most ``max_bits`` bits reach within its range."""
    root = np.arange(len(prints))
    for limit in range(1, max_bits + 1):
        for a, b in trie_links(prints, starts, ends, limit, root):
            while True:
                ra, rb = root[a], root[b]
                open_ = ra != rb
                if not open_.any():
                    break
                a, b = a[open_], b[open_]
                np.minimum.at(root, np.maximum(ra, rb)[open_], np.minimum(ra, rb)[open_])
                while (root != root[root]).any():
                    root[:] = root[root]
    return root


def bucket_links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) that connect near fingerprints of each bucket, at most one per fingerprint.

    Rows (mask, value, print, id) come sorted by bucket. Whole buckets are
    joined together, about ``BATCH`` rows at a time.
    """
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy().astype(np.uint64)
        mask, value = rows["mask"].to_numpy(), rows["value"].to_numpy()
        order = np.lexsort((prints, value, mask))
        prints, mask, value, ids = prints[order], mask[order], value[order], rows["id"].to_numpy()[order]
        edge = np.flatnonzero((mask[1:] != mask[:-1]) | (value[1:] != value[:-1])) + 1
        starts, ends = np.concatenate(([0], edge)), np.concatenate((edge, [len(prints)]))
        many = ends - starts > 1
        root = near_roots(prints, starts[many], ends[many], max_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        mask, value = held["mask"].to_numpy(), held["value"].to_numpy()
        done = np.flatnonzero((mask[1:] != mask[:-1]) | (value[1:] != value[:-1]))
        if len(held) >= BATCH and len(done):
            cut = done[-1] + 1
            yield links(held.iloc[:cut])
            held = held.iloc[cut:]
    if held is not None and len(held):
        yield links(held)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the ids of ``prints`` (print, id; distinct fingerprints).

    They connect exactly the fingerprints that a chain of steps of at most
    ``max_bits`` bits connects.
    """
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return bucket_links(batches, max_bits)

    found, masks = None, [0]
    limit = max(BUCKET, 1 << max_bits)  # so that a bucket to cut has more free bits than may differ
    rows = prints.select(F.lit(0).cast("long").alias("mask"), "print", "id")
    while rows is not None:
        cuts = F.create_map(*[F.lit(x) for m in masks for x in (m, _bit_groups(m, max_bits + 1))])
        again = len(masks) > 1
        masks = sorted({x for m in masks for x in _bit_groups(m, max_bits + 1)})
        rows = (rows.withColumn("mask", F.explode(cuts[F.col("mask")]))
                .withColumn("value", F.col("print").bitwiseAND(F.col("mask"))))
        if again:  # different cuts can lead to one mask
            rows = rows.distinct()
        large = stored(rows.groupBy("mask", "value").count().where(F.col("count") > limit).select("mask", "value"), "large-buckets")
        if large.isEmpty():
            small, rows = rows, None
        else:
            small = rows.join(large, ["mask", "value"], "left_anti")
            rows = stored(rows.join(large, ["mask", "value"], "left_semi").select("mask", "print", "id"), "bucket-rows")
        links = (small.repartition("mask", "value").sortWithinPartitions("mask", "value")
                 .mapInPandas(join, "a long, b long"))
        found = links if found is None else found.union(links)
    return found


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, print (long) and component.

    A component is named by the smallest doc_id that steps of at most
    ``max_bits`` differing bits reach. Texts without a word, null ones too,
    have the fingerprint 0. A row without an id counts as the largest id.
    Repeated rows fall together. Other columns are ignored.
    """
    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    prints = stored(docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"),
                                prints_of(F.col("text").cast("binary")).alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    linked = components(near_links(distinct.select("print", F.col("print").alias("id")), max_bits))
    rooted = stored(distinct.join(linked, distinct["print"] == linked["node"], "left")
                    .select("print", "id", F.coalesce("component", "print").alias("root")), "fingerprint-roots")
    # fingerprints are the nodes, as several of them can lack an id
    # stored first, so that adaptive execution can split the join where one group has very many fingerprints
    names = stored(rooted.groupBy("root").agg(F.min("id").alias("component")), "component-names")
    named = rooted.join(names, "root").select("print", "component")
    # a fingerprint with very many documents makes a skewed join, which adaptive execution splits
    return prints.join(stored(named, "fingerprint-components"), "print").select(
        *(F.when(F.col(c) != NO_ID, F.col(c)).alias(c) if c != "print" else F.col(c) for c in ("doc_id", "print", "component")))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the smallest doc_id of each near-duplicate group, all columns as they were.

    Rows that repeat a doc_id are one document and stay or go together; rows
    without an id can't be told apart and stay.
    """
    dropped_id = unused(docs.columns, "dropped_id")
    dropped = stored(near_groups(docs, words, max_bits).where("doc_id <> component")
                     .select(F.col("doc_id").alias(dropped_id)).distinct(), "near-copies")
    return docs.join(dropped, docs["doc_id"] == dropped[dropped_id], "left_anti")


def document_near_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_groups(documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
