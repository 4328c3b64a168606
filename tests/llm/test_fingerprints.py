"""Spot signatures against a plain version of their definition."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tributary.llm import spot_signatures as spots

PROSE = ("The ship left the harbour in the early morning, and the crew of the ship was tired. It sailed to the islands in the south, "
         "where the water is warm and the wind is weak. The captain said that the journey was long but that the food would last.")
TEXTS = [PROSE, PROSE.replace("captain", "master"), PROSE[:150], PROSE + " " + PROSE.upper(), "the of in", "OF the in!", "Ship", "", None, " \n?",
         "alpha | beta | gamma | delta | epsilon | zeta | eta | theta", "日本語 の 文章", "the " * 3000 + "end", "x" * 50_000 + " the long word"]
COMMON = ["the", "of", "in", "and", "is", "was", "to", "that", "it"]


def chains(text, drawn):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    content = [i for i, w in enumerate(words) if w not in COMMON]
    starts = {0} | {i + 1 for i, w in enumerate(words) if w in COMMON} | {i for i in content if words[i] in drawn}
    found = {tuple(words[j] for j in content if j >= i)[:2] for i in starts}
    return found - {()} or {(" ".join(words), "only")}


def test_likeness_is_that_of_brute_force(spark):
    pairs = [(i, a, b) for i, a in enumerate(TEXTS) for b in TEXTS]
    rows = spark.createDataFrame([(*p, "clash") for p in pairs], "doc_id int, text string, other string, near_other string").repartition(4)
    words = sorted({w for t in TEXTS for w in re.split(r"[\W_]+", (t or "").lower()) if w})
    drawn = {r[0] for r in spark.createDataFrame([(w,) for w in words], "w string").where(F.pmod(F.hash("w"), F.lit(spots.DRAWN)) == 0).collect()}
    got = spots.compare_versions(rows, "text", {"other": "other"}, COMMON)
    assert got.columns == ["doc_id", "text", "other", "fingerprint", "other_fingerprint", "near_other"]
    for r in got.collect():
        a, b = chains(r["text"], drawn), chains(r["other"], drawn)
        share = len(a & b) / len(a | b)
        assert r["near_other"] == pytest.approx(share if share >= spots.LEAST else 0), (r["text"], r["other"])
        assert len(r["fingerprint"]) == 8 * len(a) and (r["fingerprint"] == r["other_fingerprint"]) == (a == b)
    assert spots.compare_versions(rows.limit(0), "text", {}, COMMON).count() == 0


def test_common_words_are_the_frequent_ones(spark):
    docs = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, count int")
    seen = Counter(w for t in TEXTS for w in re.split(r"[\W_]+", (t or "").lower()) if w)
    assert spots.common_words(docs, 0.002) == sorted(w for w, n in seen.items() if n >= 0.002 * sum(seen.values()))
    assert spots.common_words(docs.limit(0)) == []
