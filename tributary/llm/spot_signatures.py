"""Document fingerprints made of spot signatures.

Common words (articles, pronouns, prepositions) are dense in prose and rare in menus,
lists and boilerplate. Each run of them is an anchor, and the next content words
after it form a signature. A document's fingerprint is the set of its signatures, so
it follows the running text, and an edit changes only the signatures around it.

Two fingerprints are compared by the share of signatures they have in common
(Jaccard). It can't exceed the ratio of their sizes. Fingerprints are therefore
partitioned by size, and those of partitions that don't touch are told apart
without looking at a signature.

The common words are learned from the corpus, in any language: each makes up at
least ``COMMON_SHARE`` of all its words. Lists, code and rare languages have few of
them, so some other words, always the same, start signatures as well. Everything
here is made of Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import let

#: A word this frequent is an anchor; there can be no more than a thousand.
COMMON_SHARE = 0.001
#: Content words in a signature.
CHAIN = 2
#: One in so many other words, drawn by its hash, also starts a signature.
DRAWN = 8
#: Fingerprints that have less in common count as unlike.
LEAST = 0.05
ANCHOR = "\x01"


def words(text: Column) -> Column:
    """The lower-cased runs of letters and digits of a text; none if it is null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def common_words(docs: DataFrame, share: float = COMMON_SHARE) -> list[str]:
    """The words that each make up at least ``share`` of all words of ``docs`` (text).

    Words are first counted by hash value; only those with a frequent one are
    then counted by themselves, so rare words are never shuffled.
    """
    found = docs.select(F.explode(words(F.col("text"))).alias("word"))
    value = F.pmod(F.hash("word"), F.lit(1 << 16))
    counts = found.groupBy(value.alias("value")).count().collect()
    least = max(share * sum(r["count"] for r in counts), 1)
    frequent = [r["value"] for r in counts if r["count"] >= least]
    rows = found.where(value.isin(frequent)).groupBy("word").count().where(F.col("count") >= least).collect()
    return sorted(r["word"] for r in rows)


def signatures(text: Column, anchors: Iterable[str], chain: int = CHAIN) -> Column:
    """The set of spot signatures of a text, as sorted 32-bit numbers.

    The start of a text is an anchor too. A text of common words alone, or of
    none, has one signature that stands for all its words, so no set is empty.
    """
    anchors = list(anchors)

    def mark(word: Column) -> Column:
        drawn = F.pmod(F.hash(word), F.lit(DRAWN)) == 0
        return F.when(word.isin(anchors), ANCHOR).otherwise(F.concat(F.when(drawn, ANCHOR).otherwise(""), word, F.lit(" ")))

    def spots(found: Column) -> Column:
        marked = F.concat(F.lit(ANCHOR), F.array_join(F.transform(found, mark), ""))
        runs = F.regexp_extract_all(marked, F.lit(f"{ANCHOR}++(?=((?:[^{ANCHOR} ]+ {ANCHOR}*+){{1,{chain}}}))"), F.lit(1))
        chains = let(runs, lambda r: F.when(F.size(r) > 0, r).otherwise(F.array(F.array_join(found, " "))))
        return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, ANCHOR, "")))))

    return let(words(text), spots)


def fingerprint(spots: Column) -> Column:
    """A set of signatures as text, eight hexadecimal digits for each."""
    return F.array_join(F.transform(spots, lambda s: F.lpad(F.lower(F.hex(s.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(left: Column, right: Column, least: float = LEAST) -> Column:
    """The share of signatures that two sets have in common, 0 if it is below ``least``."""
    partition = lambda spots: F.floor(F.log(F.size(spots)) / -math.log(least))
    shared = let(F.size(F.array_intersect(left, right)), lambda n: n / (F.size(left) + F.size(right) - n))
    near = F.abs(partition(left) - partition(right)) <= 1
    return F.when(near & (F.least(F.size(left), F.size(right)) >= least * F.greatest(F.size(left), F.size(right))),
                  let(shared, lambda s: F.when(s >= least, s).otherwise(0.0))).otherwise(0.0)


def compare_versions(rows: DataFrame, text: str, others: dict[str, str], anchors: Iterable[str], least: float = LEAST) -> DataFrame:
    """``rows`` with fingerprints of the column ``text`` and of other texts, and how like they are.

    ``others`` maps a name to the column of another text. Adds ``fingerprint`` and, for
    each name, ``<name>_fingerprint`` and ``near_<name>`` (0 to 1); columns of these names
    are replaced. Equal texts have equal fingerprints. Null and empty texts are
    alike, texts are read whole however long they are, and repeated rows and an
    empty table pass through as they are.
    """
    anchors = list(anchors)
    named = {"": text} | {f"{name}_": column for name, column in others.items()}
    spots = rows.select(F.struct("*").alias("row"), *(signatures(F.col(c), anchors).alias(f"{n}spots") for n, c in named.items()))
    new = {f"{n}fingerprint": fingerprint(F.col(f"{n}spots")) for n in named} | {
        f"near_{n}": likeness(F.col("spots"), F.col(f"{n}_spots"), least) for n in others}
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c.lower() not in {n.lower() for n in new}]
    return spots.select(*kept, *(value.alias(name) for name, value in new.items()))
