"""Mixing a corpus to target shares by iterative proportional fitting.

Documents are counted in cells of source, language and topic. The cells' token
weights are scaled to the target shares of each dimension in turn until all of
them hold at once. A cell's final weight over its tokens says how much of it the
mixture wants, which gives the probability with which its documents are sampled.
The sample is as large as it can be with the wanted shares. Where targets
contradict each other, as for a language that only one source has, the last
round's weights are what the sample follows.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import documents, stored, unused

#: Target shares are the natural ones to this power: under 1, small groups gain.
TEMPERATURE = 0.7
#: How far a share of the sample may be from the wanted one: by this part of it, and by this part of all tokens.
RELATIVE, ABSOLUTE = 0.02, 0.002
TOPICS = 16
#: The shares hold when no factor changes by more than this in a round.
TOLERANCE = 1e-2
MAX_ROUNDS = 50

DIMENSIONS = ("source", "lang", "topic")


def profile(text: str) -> Column:
    """(topic, tokens) of a text column.

    The topic is lexical: the most frequent word of six letters or more, the
    first in the alphabet of several, put into one of ``TOPICS`` groups by a
    hash. Texts without such a word have an empty topic.
    """
    @F.pandas_udf("word string, tokens long")
    def of(texts: pd.Series) -> pd.DataFrame:
        words, tokens = [], []
        for text in texts:
            found = (text or "").lower().split()
            long = Counter(w for w in found if len(w) >= 6 and w.isalpha())
            most = max(long.values(), default=0)
            words.append(min((w for w, n in long.items() if n == most), default=None))
            tokens.append(len(found) + 1)  # the end of a document is a token too
        return pd.DataFrame({"word": pd.Series(words, dtype="object"), "tokens": pd.Series(tokens, dtype="int64")})

    return of(text)


def _cell(docs: DataFrame, found: str) -> dict[str, Column]:
    """The dimensions of a document as text; a missing value is an empty one."""
    topic = F.pmod(F.xxhash64(F.col(found)["word"]), F.lit(TOPICS)).cast("string")
    return {"source": F.coalesce(docs["source"].cast("string"), F.lit("")), "lang": F.coalesce(docs["lang"].cast("string"), F.lit("")),
            "topic": F.when(F.col(found)["word"].isNotNull(), topic).otherwise("")}


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with a column weight whose share per value of each dimension is the target's.

    ``cells`` has the dimensions and tokens (above 0); each target table has its
    dimension and share, adding up to 1. The weights add up to all tokens. Only
    one factor per value of each dimension changes from round to round.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    factors = {d: t.select(d, F.lit(1.0).alias(f"{d}_factor")) for d, t in targets.items()}

    def weighted(dimensions: list[str]) -> DataFrame:
        found, weight = cells, F.col("tokens").cast("double")
        for d in dimensions:
            found, weight = found.join(factors[d], d), weight * F.col(f"{d}_factor")
        return found.withColumn("weight", weight)

    for _ in range(MAX_ROUNDS):
        change = 0.0
        for d, target in targets.items():
            new = (weighted([x for x in targets if x != d]).groupBy(d).agg(F.sum("weight").alias("now")).join(target, d)
                   .join(factors[d].withColumnRenamed(f"{d}_factor", "old"), d)
                   .select(d, (F.col("share") * total / F.col("now")).alias(f"{d}_factor"), "old"))
            new = stored(new, f"{d}-factors")
            change = max(change, new.agg(F.max(F.abs(F.col(f"{d}_factor") / F.col("old") - 1))).first()[0] or 0.0)
            factors[d] = new.drop("old")
        if change < TOLERANCE:
            break
    return weighted(list(targets)).select(*targets, "tokens", "weight")


def tempered(cells: DataFrame, dimension: str, temperature: float = TEMPERATURE) -> DataFrame:
    """Target shares for a dimension: its natural token shares to a power, scaled to add up to 1."""
    marginal = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("part"))
    whole = marginal.agg(F.sum("part")).first()[0]
    return marginal.select(dimension, (F.col("part") / F.lit(whole)).alias("share"))


def calibrate(cells: DataFrame) -> DataFrame:
    """Dimensions and probability: min(1, scale * weight / tokens), with the largest scale that keeps the weights' shares.

    A cell that would need more documents than it has is kept whole. The scale
    ends where this moves the share of any source, language or topic by more
    than ``RELATIVE`` of it and ``ABSOLUTE`` together.
    """
    wish = F.col("weight") / F.col("tokens")
    low, high = cells.agg(F.min(1 / wish), F.max(1 / wish)).first()
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS]))
    for _ in range(3 if low else 0):  # each pass narrows the scale to a 32nd
        steps = [low * (high / low) ** (i / 32) for i in range(33)]
        sums = {f"s{i}": F.sum(F.least("tokens", F.col("weight") * s)) for i, s in enumerate(steps)} | {"wanted": F.sum("weight")}
        shares = stored(cells.select("tokens", "weight", values.alias("of")).groupBy("of").agg(*[v.alias(k) for k, v in sums.items()]), "shares")
        total = shares.where(F.col("of.dimension") == DIMENSIONS[0]).agg(*[F.sum(k).alias(k) for k in sums]).first()
        wanted = F.col("wanted") / total["wanted"]
        off = shares.agg(*[F.max(F.abs(F.col(f"s{i}") / total[f"s{i}"] - wanted) - RELATIVE * wanted) for i in range(33)]).first()
        last = next((i for i, x in enumerate(off) if i and x > ABSOLUTE), 33) - 1
        low, high = steps[last], steps[min(last + 1, 32)]
    return cells.select(*DIMENSIONS, F.least(F.lit(1.0), wish * F.lit(low)).alias("probability"))


def probabilities(profiled: DataFrame) -> DataFrame:
    """Sampling probability of each cell of ``profiled`` (the dimensions and tokens of documents)."""
    cells = stored(profiled.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    raked = stored(rake(cells, {d: stored(tempered(cells, d), f"{d}-shares") for d in DIMENSIONS}), "raked-cells")
    return stored(calibrate(raked), "probabilities")


def chance(*columns: str) -> Column:
    """A number from 0 up to 1 that is fixed by the values of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) / F.lit(float(1 << 53))


def mark_mixture(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source) with its part in the mixture.

    Returns doc_id, source, lang, topic, tokens, probability and sampled. A null
    source or language is a group of its own, named by an empty text. The draw
    depends on doc_id and text alone, so repeated rows share it. Other columns
    are ignored; an empty table gives an empty result.
    """
    found = docs.select("doc_id", "source", "lang", chance("doc_id", "text").alias("draw"), profile("text").alias("found"))
    profiled = stored(found.select("doc_id", "draw", F.col("found.tokens").alias("tokens"),
                                   *(c.alias(k) for k, c in _cell(found, "found").items())), "profiles")
    return profiled.join(probabilities(profiled), list(DIMENSIONS)).select(
        "doc_id", *DIMENSIONS, "tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled"))


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The sampled documents of ``mark_mixture``, all columns as they were."""
    found, draw, probability = (unused(docs.columns, c) for c in ("found", "draw", "probability"))
    names = {d: unused(docs.columns, f"cell_{d}") for d in DIMENSIONS}
    marked = docs.withColumn(found, profile("text"))
    cells = _cell(marked, found)
    rates = probabilities(marked.select(F.col(found)["tokens"].alias("tokens"), *(c.alias(d) for d, c in cells.items())))
    rates = rates.select(F.col("probability").alias(probability), *(F.col(d).alias(n) for d, n in names.items()))
    return (marked.withColumns({names[d]: c for d, c in cells.items()} | {draw: chance("doc_id", "text")})
            .join(rates, list(names.values())).where(F.col(draw) < F.col(probability)).select(*(docs[c] for c in docs.columns)))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampling probability in the mixture, and whether it is drawn."""
    return mark_mixture(documents(spark, folder))
