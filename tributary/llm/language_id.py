"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts is learned: how often each byte
follows the one, two and three bytes before it. A byte's probability comes from
the longest context in which it was seen; each shorter context is reached
through an escape probability, with the bytes already ruled out left out. The
statistics are frozen after learning, so the code length of every byte in every
context is worked out once, and a text's code length in a language is a sum of
table entries. The language that codes a text shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import documents

ORDER = 3
#: Labelled documents that are learned from per language, about; all if there are fewer.
SAMPLE = 2000
#: Three-byte contexts in the tables; the rarest beyond it fall back to two bytes.
CONTEXTS = 1 << 14
#: Bytes that are coded at once.
CHUNK = 1 << 20
UNKNOWN = "und"

_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """Lower-case UTF-8 text with one space for each run of ASCII characters that aren't letters."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())


def _windows(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts with the three before it, as one number each; texts begin after spaces."""
    data = np.frombuffer(b"".join(b"   " + t + b" " for t in texts), np.uint8).astype(np.uint32)
    grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    starts = np.cumsum([0] + [len(t) + 4 for t in texts[:-1]])
    inside = np.ones(len(data), bool)
    for i in range(ORDER):
        inside[starts + i] = False
    return grams[inside[3:]]


def _code_lengths(levels: list[np.ndarray]) -> np.ndarray:
    """Bits for each next symbol, by context row; ``levels`` are counts from the longest context to none."""
    shape = levels[0].shape
    chance, escape, seen = np.zeros(shape), np.ones((shape[0], 1)), np.zeros(shape, bool)
    for counts in levels:
        left = np.where(seen, 0, counts)
        total, kinds = left.sum(1, keepdims=True), (left > 0).sum(1, keepdims=True)
        chance += escape * left / np.maximum(total + kinds, 1)
        escape = np.where(total > 0, escape * kinds / np.maximum(total + kinds, 1), escape)
        seen |= left > 0
    rest = (~seen).sum(1, keepdims=True)
    return -np.log2(np.where(seen, chance, escape / np.maximum(rest, 1)))


@dataclass
class Model:
    """Frozen code lengths of each language."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; all unseen bytes share symbol 0
    rows: np.ndarray  # three symbols -> context row
    bits: np.ndarray  # language, context row * symbols + next symbol -> bits

    def code(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text in each language."""
        out = np.zeros((len(texts), len(self.languages)))
        pieces: list[bytes] = []
        owners: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            text = b"   " + text + b" "
            for at in range(ORDER, len(text), CHUNK):
                pieces.append(text[at - ORDER:at + CHUNK])
                owners.append(i)
                size += len(pieces[-1])
                if size >= CHUNK:
                    self._add(out, pieces, owners)
                    pieces, owners, size = [], [], 0
        if pieces:
            self._add(out, pieces, owners)
        return out

    def _add(self, out: np.ndarray, pieces: list[bytes], owners: list[int]) -> None:
        n = int(self.symbols.max()) + 1
        s = self.symbols[np.frombuffer(b"".join(pieces), np.uint8)]
        at = self.rows[(s[:-3] * n + s[1:-2]) * n + s[2:-1]] * n + s[3:]
        ends = np.cumsum([len(p) for p in pieces]) - ORDER
        # what lies between a piece's end and the next one's first coded byte belongs to neither
        cuts = np.stack([np.concatenate(([0], ends[:-1] + ORDER)), ends], 1).ravel()[:-1]
        for k, bits in enumerate(self.bits):
            np.add.at(out[:, k], owners, np.add.reduceat(bits[at], cuts, dtype=np.float64)[::2])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability among the learned ones."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = self.code([letters(t) for t in texts])
        best = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, score, 0.0)


def build(counts: pd.DataFrame) -> Model:
    """A model from how often each four-byte window (gram) occurs (n) in each language (lang)."""
    languages = sorted(counts["lang"].unique())
    gram = counts["gram"].to_numpy().astype(np.int64)
    four = np.stack([gram >> shift & 255 for shift in (24, 16, 8, 0)])
    used = np.unique(four)
    symbols = np.zeros(256, np.int32)
    symbols[used] = np.arange(1, len(used) + 1)
    n = len(used) + 1
    a, b, c, d = symbols[four].astype(np.int64)
    context, weight = (a * n + b) * n + c, counts["n"].to_numpy()
    codes, where = np.unique(context, return_inverse=True)
    common = np.sort(np.argsort(-np.bincount(where, weight), kind="stable")[:CONTEXTS])
    codes = codes[common]
    pair = np.arange(n * n)
    rows = np.tile(pair.astype(np.int32), n)  # the last two of three symbols
    rows[codes] = n * n + np.arange(len(codes))
    bits = np.empty((len(languages), (n * n + len(codes)) * n), np.float32)
    for k, lang in enumerate(languages):
        own = (counts["lang"] == lang).to_numpy()
        count = lambda key, size: np.bincount(key[own], weight[own], size)
        three = count((b * n + c) * n + d, n**3).reshape(n * n, n)
        two, one = three.reshape(n, n, n).sum(0), three.sum(0)
        longest = np.zeros((len(codes), n))
        slot = np.searchsorted(codes, context).clip(max=len(codes) - 1)
        hit = own & (codes[slot] == context)
        np.add.at(longest, (slot[hit], d[hit]), weight[hit])
        tail = codes % (n * n)
        everywhere = lambda x, m: np.broadcast_to(x, (m, n))
        bits[k] = np.concatenate([
            _code_lengths([three, two[pair % n], everywhere(one, n * n)]),
            _code_lengths([longest, three[tail], two[tail % n], everywhere(one, len(codes))])]).ravel()
    return Model(languages, symbols, rows, bits)


def learn(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from rows with text and lang; rows without either are left out.

    About ``sample`` documents per language are learned from, drawn with a fixed seed.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros(256, np.int32), np.zeros(1, np.int32), np.zeros((0, 1), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                gram, n = np.unique(_windows([letters(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    grams = (labelled.where(F.rand(seed=7) < share[F.col("lang")])
             .mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    return build(grams.toPandas().sort_values(["lang", "gram"], ignore_index=True))  # bounded by the sample


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, lang_pred and score (0 to 1).

    A text that is null or has no letter gives ``und`` with score 0. Repeated
    rows are predicted one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned without the held-out quarter of the documents."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, learn(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
