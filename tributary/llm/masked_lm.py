"""Document scores from a masked language model: pseudo-log-likelihood.

Small networks predict every word from the words on both sides of it. A network
tells 128 tokens apart: the most frequent words, and groups of all other words.
There are ``VIEWS`` networks, and each groups the words differently: the first by
length and last letter, the others by a hash. A word's probability is the mean of
what the networks give it: its group's probability times its share of the group's
words in the corpus. Hardly any two words are in the same groups everywhere, so each
word has a probability of its own in every context, and is a context of its own.

A network's training loss depends on the corpus only through how often each token
occurs between each pair of neighbours. Spark adds these counts up over the whole
corpus, and numpy then follows the exact gradient of the whole corpus's loss.

Two kinds of knowledge grow with the corpus and stay in Spark tables. One is the
count of every word: only words with at least a fixed share of the text, of which
there can be no more than ``FREQUENT``, are sent to the tasks, and the others are
joined. The other is a memory of passages: a word whose passage occurs a second time
in the corpus is recalled from there with the probability ``RECALL``, and else
predicted by the networks. A document's score is the sum of its words' conditional
log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import documents, stored

#: Token 0 stands before and after every document, the next ones for groups of rarer words.
ENDINGS = 16
GROUPS = 2 * ENDINGS
VOCABULARY = 128
VIEWS = 3
#: A word with at least one in so many of the corpus's words is looked up in memory.
FREQUENT = 1 << 18
HIDDEN = 32
#: Gradient steps of the first network, and of the others, which begin with the first one's words.
STEPS, MORE_STEPS = 300, 75
RATE = 0.02
#: Mean length of a passage in words, and the least length of one that can be recalled.
PASSAGE = 32
SHORTEST = 8
RECALL = 0.5

_ENDING = np.array([b % (ENDINGS - 2) if 97 <= b <= 122 else ENDINGS - 1 if b > 127 else ENDINGS - 2 for b in range(256)])
LONG_WORD = 6  # bytes

_BASE = 0x9E3779B97F4A7C15  # any odd number of 64 bits
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


def split_words(text: str | None) -> list[bytes]:
    """The lower-case words of a text."""
    return (text or "").lower().encode("utf-8", "replace").split()


def digests(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``values``; the runs begin at ``starts`` and fill the whole array."""
    power = lambda x: np.multiply.accumulate(np.full(len(values), x, np.uint64))
    found = np.add.reduceat(values * power(_BASE), starts) * power(_INVERSE)[starts]
    found = (found ^ (found >> np.uint64(31))) * np.uint64(_BASE)
    return found ^ (found >> np.uint64(32))


def groups(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token of each word's group in every view (views, words), and each word's hash."""
    if not found:
        return np.zeros((VIEWS, 0), np.int64), np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(found) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    size = np.diff(ends, prepend=-1) - 1
    digest = digests(_BYTES[data], ends - size)
    hashed = [(digest >> np.uint64(8 * view)) % np.uint64(GROUPS) for view in range(1, VIEWS)]
    return 1 + np.stack([_ENDING[data[ends - 1]] + ENDINGS * (size > LONG_WORD), *hashed]).astype(np.int64), digest


def passages(digest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each passage of a text begins, and its hash, from the hashes of the text's words.

    A passage ends between two words whose hashes say so, so that equal stretches
    of two texts are cut alike, wherever they stand.
    """
    pair = (digest[:-1] * np.uint64(3) + digest[1:]) * np.uint64(_BASE)
    starts = np.concatenate(([0], 1 + np.flatnonzero(pair >> np.uint64(32) < np.uint64((1 << 32) // PASSAGE))))
    return starts, digests(digest, starts)


@dataclass
class Words:
    """The corpus's frequent words, the most frequent first."""

    place: dict[bytes, int]
    counts: np.ndarray  # by place; a last entry of 1 stands for all other words

    def look_up(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's token in every view (its own for the first places, else its group's), place or -1, and hash."""
        place = np.fromiter(map(self.place.get, found, repeat(-1)), np.int64, len(found))
        own = (place >= 0) & (place < VOCABULARY - 1 - GROUPS)
        grouped, digest = groups(found)
        return np.where(own, 1 + GROUPS + place, grouped), place, digest


def windows(tokens: np.ndarray) -> np.ndarray:
    """For each token (views, words): view, left neighbour, right neighbour and the token itself, as one number."""
    t = np.pad(tokens, ((0, 0), (1, 1)))
    view = np.arange(len(t))[:, None]
    return ((view * VOCABULARY + t[:, :-2]) * VOCABULARY + t[:, 2:]) * VOCABULARY + t[:, 1:-1]


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` with how often it occurs: word and n."""
    found = docs.select(F.explode(F.split(F.lower("text"), r"[\x09-\x0D\x20]+")).alias("word")).where("word <> ''")
    return stored(found.groupBy("word").agg(F.count("*").alias("n")), "word-counts")


def frequent_words(counted: DataFrame) -> Words:
    """The frequent words of ``word_counts``; ties go by the alphabet."""
    total = counted.agg(F.sum("n")).first()[0] or 0
    found = counted.where(F.col("n") >= total / FREQUENT).toArrow()
    top = sorted((-n, word.encode()) for word, n in zip(*(found[c].to_pylist() for c in ("word", "n")), strict=True))
    return Words({word: i for i, (_, word) in enumerate(top)}, np.array([-n for n, _ in top] + [1], np.float64))


def window_counts(docs: DataFrame, words: Words) -> Iterator[np.ndarray]:
    """For each view, how often each token occurs between each pair of neighbours, over all of ``docs``."""
    size = VOCABULARY**3

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(VIEWS * size, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, windows(words.look_up(split_words(text))[0]).ravel(), 1)
        for view, part in enumerate(total.reshape(VIEWS, size)):
            seen = np.flatnonzero(part)
            yield pd.DataFrame({"view": view, "window": seen, "n": part[seen]})

    counted = stored(docs.select("text").mapInPandas(count, "view int, window int, n long")
                     .groupBy("view", "window").agg(F.sum("n").alias("n")), "windows")
    for view in range(VIEWS):
        found = counted.where(F.col("view") == view).select("window", "n").toArrow()  # at most ``size`` rows, two million
        counts = np.zeros(size, np.float32)
        counts[found["window"].to_numpy()] = found["n"]
        yield counts.reshape(VOCABULARY**2, VOCABULARY)


@dataclass
class Network:
    """One hidden layer over the embeddings of both neighbours, with a softmax over all tokens."""

    left: np.ndarray
    right: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer and token probabilities for every pair of neighbours."""
        hidden = np.tanh(self.left[:, None] + self.right[None]).reshape(-1, HIDDEN)
        logits = hidden @ self.out + self.bias
        logits -= logits.max(1, keepdims=True)
        chances = np.exp(logits, out=logits)
        chances /= chances.sum(1, keepdims=True)
        return hidden, chances


def train(counts: np.ndarray, steps: int, known: Network | None = None) -> Network:
    """A network fitted to the counts by full-batch gradient steps with Adam.

    It begins with what the network ``known`` has learned about tokens that are one word.
    """
    random = np.random.default_rng(0)
    start = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    parts = [start(VOCABULARY, HIDDEN), start(VOCABULARY, HIDDEN), start(HIDDEN, VOCABULARY),
             np.log(counts.sum(0) + 1).astype(np.float32)]
    if known:
        parts[0][1 + GROUPS:], parts[1][1 + GROUPS:] = known.left[1 + GROUPS:], known.right[1 + GROUPS:]
        parts[2][:, 1 + GROUPS:], parts[3][1 + GROUPS:] = known.out[:, 1 + GROUPS:], known.bias[1 + GROUPS:]
    share = counts / max(counts.sum(), 1)
    weight = share.sum(1, keepdims=True)
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        hidden, error = Network(*parts).forward()
        error *= weight
        error -= share
        back = ((error @ parts[2].T) * (1 - hidden**2)).reshape(VOCABULARY, VOCABULARY, HIDDEN)
        for i, gradient in enumerate((back.sum(1), back.sum(0), hidden.T @ error, error.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.999 * second[i] + 0.001 * gradient**2
            parts[i] = parts[i] - RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Network(*parts)


def group_totals(counts: np.ndarray) -> np.ndarray:
    """How many words each group has in the corpus, by token; 1 for tokens that are one word."""
    totals = counts.sum(0, dtype=np.float64)
    totals[1 + GROUPS:] = 1
    return np.maximum(totals, 1)


def learn(docs: DataFrame, words: Words) -> list[tuple[Network, np.ndarray]]:
    """For each view, a network trained on all of ``docs``, and its ``group_totals``."""
    views: list[tuple[Network, np.ndarray]] = []
    for counts in window_counts(docs, words):
        network = train(counts, MORE_STEPS, views[0][0]) if views else train(counts, STEPS)
        views.append((network, group_totals(counts)))
    return views


def window_chances(views: list[tuple[Network, np.ndarray]]) -> np.ndarray:
    """By window: the probability of the token between its neighbours, for one of the corpus's words of that token."""
    least = 1e-30  # keeps logarithms finite
    return np.concatenate([np.maximum(network.forward()[1] / totals.astype(np.float32), least).ravel() for network, totals in views])


def score(docs: DataFrame, counted: DataFrame, words: Words, views: list[tuple[Network, np.ndarray]]) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_tokens, log_likelihood and mean_log_prob.

    ``counted`` is the corpus's ``word_counts``, ``views`` what ``learn`` returns.
    A word that the corpus lacks counts as one that it has once. Passages are
    recalled from any other place in ``docs``, so repeated rows, which are scored
    one by one, recall each other. Texts without a word, null ones too, have a
    log-likelihood of 0 over 0 tokens and no mean. Very long texts are read whole.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, views))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, model = shared.value[0], window_chances(shared.value[1])
        counts = frequent.counts.copy()
        counts[:VOCABULARY - 1 - GROUPS] = 1  # these words are tokens of their own
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                found = split_words(text)
                if not found:
                    rows.append((row, doc_id, 0, None, 0.0, 0.0, ""))
                    continue
                tokens, place, digest = frequent.look_up(found)
                chance = model[windows(tokens)].mean(0, dtype=np.float64) * counts[place]
                starts, keys = passages(digest)
                alone = np.add.reduceat(np.log(chance), starts)
                recalled = np.add.reduceat(np.log(RECALL + (1 - RECALL) * chance), starts)
                rare = np.flatnonzero(place < 0)
                cuts = np.searchsorted(rare, [*starts, len(found)])
                sizes = np.diff(starts, append=len(found))
                short, others = 0.0, []
                for i, size in enumerate(sizes.tolist()):
                    unknown = [found[j] for j in rare[cuts[i]:cuts[i + 1]]]
                    if size < SHORTEST:
                        short += alone[i]
                        others += unknown
                    else:
                        rows.append((row, None, size, keys[i].astype(np.int64), alone[i], recalled[i], b" ".join(unknown).decode()))
                rows.append((row, doc_id, int(sizes[sizes < SHORTEST].sum()), None, short, short, b" ".join(others).decode()))
            found = pd.DataFrame(rows, columns=["row", "doc_id", "n_tokens", "key", "alone", "recalled", "rare"])
            yield found.astype({"key": "Int64"})

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "text")
    # a row for each passage, and one with the doc_id for each document's short passages together
    parts = stored(numbered.mapInPandas(
        scored, "row long, doc_id string, n_tokens int, key long, alone double, recalled double, rare string"), "passages")
    keyed = parts.where("key is not null")
    again = stored(keyed.groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("again")), "repeated-passages")
    judged = stored(keyed.join(again, "key", "left").select(
        "row", "doc_id", "n_tokens", F.when(F.col("again"), F.col("recalled")).otherwise(F.col("alone")).alias("known"),
        F.when(F.col("again"), "").otherwise(F.col("rare")).alias("rare"))
        .unionByName(parts.where("key is null").select("row", "doc_id", "n_tokens", F.col("alone").alias("known"), "rare")), "judged-passages")
    rare = (judged.where("rare <> ''").select("row", F.explode(F.split("rare", " ")).alias("word"))
            .join(counted.where("n > 1"), "word").groupBy("row").agg(F.sum(F.ln("n")).alias("known")))
    return (judged.drop("rare").unionByName(rare, allowMissingColumns=True).groupBy("row")
            .agg(F.max("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                 F.sum("known").alias("log_likelihood"))
            .drop("row")
            .withColumn("mean_log_prob", F.expr("try_divide(log_likelihood, n_tokens)")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pseudo-log-likelihood under a model of the whole corpus."""
    docs = documents(spark, folder)
    counted = word_counts(docs)
    words = frequent_words(counted)
    return score(docs, counted, words, learn(docs, words))
