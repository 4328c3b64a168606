"""Repair of broken conversations by weighted interval parsing.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word. A broken one is repaired by the
cheapest edits: a turn is kept (K), given the other role (R) or deleted (D), or an
empty turn is inserted (I). Of equally cheap repairs the one whose letters come
first in the alphabet is taken.

The repair is a parse of the turns with a grammar in Chomsky normal form. Its
symbols say what a span of turns does to a conversation: ``ua`` leads from one that
ends with a user turn to one that ends with an assistant turn. A span has a cell for
each symbol with the least (cost, letters), closed under insertions; ``ac`` of two
neighbouring spans comes from ``ab`` and ``bc``. A symbol can be split at any turn, all
splits give the same minimum, and so one is enough: spans are joined bottom-up,
those of equal length first, and the work grows with the number of turns and not
with its cube.

Turns are dealt out by ranges of conversation and turn, so a very long conversation
is parsed by many tasks, whose spans are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import stored

#: What a conversation ended with so far (nothing, or the initial of a role), and what may come next.
FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}
SOUND = ("--", "-a")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\f\r"

Span = dict[str, tuple[int, str]]


def joined(left: Span, right: Span) -> Span:
    """The cells of two neighbouring spans together."""
    out: Span = {}
    for (a, b), (cost, letters) in left.items():
        for c in FOLLOWS:
            if more := right.get(b + c):
                cell = cost + more[0], letters + more[1]
                if a + c not in out or cell < out[a + c]:
                    out[a + c] = cell
    return out


@cache
def insertions() -> Span:
    """The cells of a span without turns: any number of insertions."""
    span = {a + a: (0, "") for a in FOLLOWS} | {a + b: (INSERT, "I") for a, after in FOLLOWS.items() for b in after if b != "s"}
    while (longer := joined(span, span)) != span:
        span = longer
    return span


@cache
def turn_span(initial: str, fault: str) -> Span:
    """The cells of one turn: blank and duplicate ones must go, truncated ones cost more if they stay."""
    span = {a + a: (DELETE, "D") for a in FOLLOWS}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        span |= {a + b: (extra, "K") if b == initial else (REROLE + extra, "R")
                 for a, after in FOLLOWS.items() for b in after if b == initial or b != "s"}
    return joined(joined(insertions(), span), insertions())


class Parse:
    """A run of a conversation's turns: its spans, joined by length, and its faulty changes of role."""

    def __init__(self) -> None:
        self.spans: list[tuple[int, Span]] = []
        self.first = self.last = None
        self.illegal = 0

    def add(self, length: int, span: Span, first: str, last: str, illegal: int = 0) -> None:
        self.illegal += illegal + (self.last is not None and self.last + first not in ("su", "ua", "au"))
        self.first, self.last = first if self.first is None else self.first, last
        while self.spans and self.spans[-1][0] <= length:
            before, left = self.spans.pop()
            length, span = length + before, joined(left, span)
        self.spans.append((length, span))

    def whole(self) -> tuple[int, Span]:
        length, span = self.spans.pop()
        while self.spans:
            before, left = self.spans.pop()
            length, span = length + before, joined(left, span)
        return length, span


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    return chain.from_iterable(batch.itertuples(index=False, name=None) for batch in batches)


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while some := list(islice(rows, 1000)):
        yield pd.DataFrame(some, columns=columns)


RUN = "conv string, part int, length long, first string, last string, illegal long, symbols array<string>, costs array<long>, letters array<string>"


def _parse_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for the turns (conv, part, initial, fault) of each conversation in a task."""
    def runs() -> Iterator[tuple]:
        for (conv, part), turns in groupby(_rows(batches), itemgetter(0, 1)):
            run = Parse()
            for _, _, initial, fault in turns:
                run.add(1, turn_span(initial if initial in FOLLOWS else "", fault), initial, initial)
            length, span = run.whole()
            yield (conv, part, length, run.first, run.last, run.illegal, list(span), *map(list, zip(*span.values(), strict=True)))

    return _frames(runs(), [c.split()[0] for c in RUN.split(", ")])


def _join_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cheapest repair of each conversation from its runs, which come in order."""
    def repairs() -> Iterator[tuple]:
        for conv, runs in groupby(_rows(batches), itemgetter(0)):
            whole = Parse()
            for _, _, length, first, last, illegal, symbols, costs, letters in runs:
                whole.add(length, dict(zip(symbols, zip(map(int, costs), letters, strict=True), strict=True)), first, last, illegal)
            span = whole.whole()[1]
            yield conv, whole.illegal, *min(span[s] for s in SOUND if s in span)

    return _frames(repairs(), ["conv", "illegal", "cost", "audit"])


def _prepared(rows: DataFrame) -> DataFrame:
    """``rows`` with what puts a conversation's turns in order: turn, role and a digest of the text."""
    text = F.coalesce("text", F.lit(""))
    return rows.select(F.col("conv_id").cast("string").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.md5(text.cast("binary")).alias("digest"), text.alias("text"))


def _faults(turns: DataFrame) -> DataFrame:
    """Prepared turns without their texts, each with its first fault: blank, duplicate, truncated or none."""
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    marked = turns.select("conv", "turn", "role", "digest", F.when(end == "", "blank").when(~end.isin(*".!?"), "truncated").otherwise("").alias("fault"))
    # numbered within one text, so that no task sorts a whole conversation
    return marked.selectExpr("*", "row_number() OVER (PARTITION BY conv, role, digest ORDER BY turn) AS nth").withColumn(
        "fault", F.when((F.col("nth") > 1) & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault"))).drop("nth")


def _parsed(faults: DataFrame) -> DataFrame:
    """(conv, illegal, cost, audit): the cheapest repair of every conversation."""
    order = ["conv", "turn", "role", "digest"]
    runs = (faults.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).sortWithinPartitions(*order)
            .select("conv", "part", F.substring("role", 1, 1).alias("initial"), "fault").mapInPandas(_parse_runs, RUN))
    return (runs.repartition("conv").sortWithinPartitions("conv", "part")
            .mapInPandas(_join_runs, "conv string, illegal long, cost long, audit string"))



def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply its letters, which come first, to the turns of each conversation."""
    def edited() -> Iterator[tuple]:
        for conv, turns in groupby(_rows(batches), itemgetter(0)):
            letters, place, last = iter(next(turns)[2]), 0, ""
            turn = next(turns, None)
            for letter in letters:
                if letter != "D":
                    role = turn[1] if letter == "K" else "assistant" if last == "u" else "user"
                    place, last = place + 1, role[0]
                    yield conv, place, role, "" if letter == "I" else turn[2], letter
                if letter != "I":
                    turn = next(turns, None)

    return _frames(edited(), ["conv", "place", "role", "text", "edit"])


def _apply(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv, place, role, text, edit) of all repaired turns; those of a conversation lie together, in order."""
    first = F.lit(0).alias("kind")
    nothing = lambda name: F.lit(None).cast(dict(turns.dtypes)[name]).alias(name)
    rows = repairs.select("conv", first, *map(nothing, ("turn", "role", "digest")), F.col("audit").alias("text")).union(
        turns.select("conv", F.lit(1), "turn", "role", "digest", "text"))
    return (rows.repartition("conv").sortWithinPartitions("conv", "kind", "turn", "role", "digest").select("conv", "role", "text")
            .mapInPandas(_edit, "conv string, place long, role string, text string, edit string"))


def repair(rows: DataFrame) -> DataFrame:
    """The sound conversations that the cheapest edits make of ``rows`` (conv_id, turn, role, text).

    Returns conv_id, place (from 1), role, text and edit: K for a turn that was
    kept, R for one with a new role, I for an inserted, empty one. A
    conversation's turns are taken by ``turn``, nulls first, and equal ones by role
    and text. A null role or text counts as empty. Turns without text and those
    that repeat an earlier one are deleted; a role that is none of system, user
    and assistant is replaced. Rows without a conv_id are one conversation. Very
    long texts pass through whole, and a very long conversation is written as a
    stream that one task reads in order. An empty table gives an empty result.
    """
    turns = _prepared(rows)
    return _apply(turns, stored(_parsed(stored(_faults(turns), "turns")), "repairs")).select(
        F.col("conv").cast(dict(rows.dtypes)["conv_id"]).alias("conv_id"), "place", "role", "text", "edit")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def digests() -> Iterator[tuple]:
        for conv, turns in groupby(_rows(batches), itemgetter(0)):
            whole = hashlib.sha256()
            for _, place, role, text in turns:
                whole.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
            yield conv, whole.hexdigest()

    return _frames(digests(), ["conv", "repaired_sha256"])


def repair_report(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows``: what is broken, and what its repair costs and gives.

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated
    (turns by their first fault), illegal (neighbouring turns whose roles don't
    follow each other), cost, audit (the letters of the edits, in order) and
    repaired_sha256, of the repaired turns as lines of ``role:text``. Odd rows
    count as ``repair`` says.
    """
    turns = _prepared(rows)
    faults = stored(_faults(turns), "turns")
    repairs = stored(_parsed(faults), "repairs")
    digests = _apply(turns, repairs).select("conv", "place", "role", "text").mapInPandas(_digests, "conv string, repaired_sha256 string")
    count: Column = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = faults.groupBy("conv").agg(count.alias("gaps"), *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    same = lambda left, right: left.join(right, left["conv"].eqNullSafe(right["conv"]), "left").drop(right["conv"])
    return same(same(counts, repairs), digests).select(
        F.col("conv").cast(dict(rows.dtypes)["conv_id"]).alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
