"""Exact de-duplication by tree-merging sorted runs of text digests.

Each input partition turns its texts into one sorted run of digests, in which
copies are already one entry. Runs then merge over a few rounds: in each round
``FAN_IN`` neighbouring lanes exchange their runs, and the sorted blocks that
meet are merged into one run per lane group. At every level equal digests are
checked by the SHA-256 of the text before they become one entry with the
identifier to keep and the number of copies. A run is spread over the tasks by
digest, so that no task holds a whole run, and a text with any number of copies
sends at most one entry per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import documents, stored, unused

FAN_IN = 16
ROUNDS = 2
#: Stands for a missing id; it loses against every other id.
NO_ID = {"smallest": 2**63 - 1, "largest": -(2**63)}
RUN = "lane int, digest long, sha binary, keep_key long, copies long"


def merge_runs(batches: Iterator[pd.DataFrame], keep: str) -> Iterator[pd.DataFrame]:
    """Merge entries of one text that lie side by side in sorted batches."""
    pick = np.minimum if keep == "smallest" else np.maximum
    held = None  # the last text's entry, which may go on in the next batch
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        if batch.empty:
            continue
        lane, digest, sha = (batch[c].to_numpy() for c in ("lane", "digest", "sha"))
        new = np.ones(len(batch), bool)
        new[1:] = (lane[1:] != lane[:-1]) | (digest[1:] != digest[:-1]) | (sha[1:] != sha[:-1])
        starts = np.flatnonzero(new)
        merged = batch.iloc[starts].assign(
            keep_key=pick.reduceat(batch["keep_key"].to_numpy(), starts),
            copies=np.add.reduceat(batch["copies"].to_numpy(), starts))
        held = merged.iloc[-1:]
        yield merged.iloc[:-1]
    if held is not None:
        yield held


def text_digests(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Per row of ``docs``: id_key (its id, or what stands for none), digest and sha of the text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID[keep])).alias("id_key"),
                       F.xxhash64(text).alias("digest"), F.unhex(F.sha2(text, 256)).alias("sha"))


def copy_groups(digests: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per distinct text: sha, keep_key and copies, from ``text_digests``."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return merge_runs(batches, keep)

    def merged(runs: DataFrame) -> DataFrame:
        return runs.sortWithinPartitions("lane", "digest", "sha").mapInPandas(merge, RUN)

    runs = merged(digests.select((F.spark_partition_id() % FAN_IN**ROUNDS).alias("lane"), "digest", "sha",
                                 F.col("id_key").alias("keep_key"), F.lit(1).cast("long").alias("copies")))
    for _ in range(ROUNDS):
        runs = merged(runs.withColumn("lane", F.expr(f"lane div {FAN_IN}").cast("int")).repartition("lane", "digest"))
    return runs.select("sha", "keep_key", "copies")


def mark_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with what becomes of it.

    Returns doc_id, keep_id (the smallest or largest id among equal texts, as
    ``keep`` says), group_size (rows with this text), kept and text_sha256.
    Texts are equal when identical; a null text counts as empty. Rows without
    an id stay only where no equal text has one. Rows that repeat an id and a
    text share their verdict. Other columns are ignored.
    """
    digests = stored(text_digests(docs, keep), "digests")
    groups = stored(copy_groups(digests, keep), "copy-groups")
    # a text with very many copies makes a skewed join, which adaptive execution splits
    named = lambda key: F.when(F.col(key) != NO_ID[keep], F.col(key))
    return digests.join(groups, "sha").select(
        named("id_key").alias("doc_id"), named("keep_key").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("id_key") == F.col("keep_key")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    The rules are those of ``mark_copies``; of rows that repeat both the id and
    the text of the row to keep, one stays, the first by a hash of its columns.
    ``docs`` is read twice, so it should be a stored table.
    """
    digests = stored(text_digests(docs, keep), "digests")
    groups = copy_groups(digests, keep)
    sha, key, nth = (unused(docs.columns, c) for c in ("text_sha", "id_key", "nth_repeat"))
    marked = docs.withColumns({sha: F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)),
                               key: F.coalesce("doc_id", F.lit(NO_ID[keep]))})
    winners = stored(groups.select(F.col("sha").alias(sha), F.col("keep_key").alias(key)), "kept-copies")
    kept = marked.join(winners, [sha, key], "left_semi")
    repeats = digests.groupBy("id_key", "sha").count().where("count > 1")
    if not repeats.isEmpty():
        # maps can't be hashed as they are
        whole = [F.to_json(F.struct(c)) if "map<" in kind else F.col(c) for c, kind in docs.dtypes]
        first = F.row_number().over(Window.partitionBy(sha, key).orderBy(F.xxhash64(*whole)))
        kept = kept.withColumn(nth, first).where(F.col(nth) == 1).drop(nth)
    return kept.drop(sha, key)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the largest id among the documents of the same text, which stays."""
    return mark_copies(documents(spark, folder), keep="largest")
