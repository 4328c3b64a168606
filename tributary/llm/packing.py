"""Packing documents into training sequences by conflict-constrained best fit.

A sequence holds ``CAPACITY`` characters, with one counted for the end of each
document. Longer documents are cut into pieces. Pieces are packed from the
longest down, each into the fullest sequence that has room for it and holds no
document of its source and no copy of its text. Sequences are kept in order of
the room left and carry a bitmap of their sources and one of their texts; the
search goes from the tightest fit upwards until a compatible one is found.

Packing runs in independent groups of about ``GROUP`` pieces, drawn at random,
so memory and time per group are the same for any corpus and any skew, and only
the last sequences of each group are left with more room than needed.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import documents

CAPACITY = 8192
GROUP = 4096


def best_fit(lengths: np.ndarray, sources: np.ndarray, texts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its place there; items of one source or one text never share a bin."""
    source = pd.factorize(sources, use_na_sentinel=False)[0]
    text, kinds = pd.factorize(texts, use_na_sentinel=False)
    copied = np.bincount(text, minlength=len(kinds))[text] > 1
    text = np.where(copied, pd.factorize(np.where(copied, text, -1))[0], -1)  # a single text can't conflict
    bins, slots = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[tuple[int, int]] = []  # (characters left, bin), in order
    held: list[list[int]] = []  # per bin: bitmap of sources, bitmap of copied texts, items
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, by_source = int(lengths[item]), 1 << int(source[item])
        by_text = 1 << int(text[item]) if text[item] >= 0 else 0
        at = bisect_left(room, (need, -1))
        while at < len(room) and (held[room[at][1]][0] & by_source or held[room[at][1]][1] & by_text):
            at += 1
        left, chosen = room.pop(at) if at < len(room) else (capacity, len(held))
        if chosen == len(held):
            held.append([0, 0, 0])
        bins[item], slots[item] = chosen, held[chosen][2]
        held[chosen] = [held[chosen][0] | by_source, held[chosen][1] | by_text, held[chosen][2] + 1]
        if left > need:
            insort(room, (left - need, chosen))
    return bins, slots


def pack(docs: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """``docs`` (doc_id, text, source) as pieces with their places in sequences.

    Returns sequence_id, slot (0, 1, ... in the sequence), doc_id, start (of the
    piece in the text, in characters), length (characters taken, with the end
    of the document) and text (the piece). A document's pieces, joined in order
    of start, are its text. A null text counts as empty and takes one
    character. Documents without a source conflict with each other like those
    of any source. Repeated rows are packed one by one, as copies of one text.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    pieces = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), text.alias("text"), F.xxhash64(text).alias("copy"),
        F.posexplode(F.sequence(F.lit(0), F.expr(f"length(coalesce(text, '')) div {capacity}").cast("int"))).alias("nth", "_"))
    groups = docs.select(F.sum(F.expr(f"1 + length(coalesce(text, '')) div {capacity}"))).first()[0] or 0
    start = F.col("nth").cast("long") * capacity
    pieces = pieces.select(
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups // group + 1)).alias("group"),
        "doc_id", "source", "copy", start.alias("start"),
        F.least(F.length("text") + 1 - start, F.lit(capacity)).cast("long").alias("length"),
        F.substring("text", (start + 1).cast("int"), F.lit(capacity)).alias("text"))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["copy", "start", "doc_id"], kind="stable")  # the same result whatever order rows arrive in
        bins, slots = best_fit(*(rows[c].to_numpy() for c in ("length", "source", "copy")), capacity)
        return rows.assign(sequence_id=rows["group"] * (1 << 24) + bins, slot=slots)[
            ["sequence_id", "slot", "doc_id", "start", "length", "text"]]

    kind = dict(docs.dtypes)["doc_id"]
    return pieces.groupBy("group").applyInPandas(
        pack_group, f"sequence_id long, slot long, doc_id {kind}, start long, length long, text string")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack(documents(spark, folder)).drop("text")
