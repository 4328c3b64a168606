"""Learned models: held-out accuracy, exact code lengths and odd texts."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tributary.llm import language_id, masked_lm, quality_classifier

# made-up languages: syllables that overlap in part
SYLLABLES = {"xx": ["ka", "to", "mi", "ra", "ne"], "yy": ["ka", "sch", "ei", "lo", "ung"], "zz": ["ñe", "to", "ci", "ó", "ra"]}


def prose(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_unseen_texts_get_their_language(spark):
    rng = random.Random(5)
    rows = [(prose(lang, rng.randint(5, 60), rng), lang) for lang in SYLLABLES for _ in range(60)] + [(None, "xx"), ("ka", None)]
    model = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(i, prose(lang, 12, rng).title() + " 42!", lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    odd = [(900, None, ""), (901, "", ""), (902, "12 ## 3", ""), (903, "日本", "")]
    got = {r["doc_id"]: r for r in language_id.identify(
        spark.createDataFrame(texts + odd, "doc_id long, text string, lang_pred string"), model).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in texts) >= 0.97 * len(texts)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3 and got[903]["lang_pred"] in SYLLABLES
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_code_lengths_are_those_of_partial_matching(monkeypatch):
    texts = {"a": [b"abab abba", b"cab"], "b": [b"bb bc"]}
    windows = pd.concat([pd.DataFrame({"lang": k, "gram": g, "n": n}) for k, t in texts.items()
                         for g, n in [np.unique(language_id._windows(t), return_counts=True)]], ignore_index=True)
    model = language_id.build(windows)
    symbols = len(set(b" abc")) + 1

    def bits(lang, text):
        seen = [b"   " + t + b" " for t in texts[lang]]
        padded, total = b"   " + text + b" ", 0.0
        for i in range(3, len(padded)):
            chance, out, found = 1.0, set(), None
            for order in (3, 2, 1, 0):
                context = padded[i - order:i]
                after = [t[j] for t in seen for j in range(3, len(t)) if t[j - order:j] == context and t[j] not in out]
                if not after:
                    continue
                kinds = len(set(after))
                if padded[i] in after:
                    found = chance * after.count(padded[i]) / (len(after) + kinds)
                    break
                chance *= kinds / (len(after) + kinds)
                out |= set(after)
            total -= math.log2(found if found else chance / (symbols - len(out)))
        return total

    for chunk in (language_id.CHUNK, 3):  # the small one cuts texts into pieces
        monkeypatch.setattr(language_id, "CHUNK", chunk)
        got = model.code([b"abba", b"", b"bbcab a"])
        want = [[bits(lang, t) for lang in "ab"] for t in (b"abba", b"", b"bbcab a")]
        assert np.allclose(got, want, rtol=1e-5)


def junk(rng):
    words = prose("xx", 80, rng).split()
    return rng.choice([" ".join(w + "###" for w in words), " ".join(words).upper() + "!!!", " ".join(w for w in words[:9] for _ in range(9))])


def test_junk_is_rejected_and_prose_stays(spark):
    rng = random.Random(3)
    text = lambda good: prose("xx", rng.randint(3, 200), rng).capitalize() + "." if good else junk(rng)
    docs = [(i, text(i % 3), "en", 1.0) for i in range(400)]
    frame = spark.createDataFrame([*docs, (900, None, "en", 1.0), (900, None, "en", 1.0)], "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 200)] + [(5000, 1), (None, 0), (3, None)], "doc_id long, quality int")
    left = quality_classifier.keep_good(frame, labels)
    assert left.columns == frame.columns
    kept = {r["doc_id"] for r in left.collect()}
    unseen = range(200, 400)
    assert sum((i in kept) == (i % 3 > 0) for i in unseen) >= 0.97 * len(unseen)
    assert quality_classifier.keep_good(frame, labels.where("quality = 1")).count() == frame.count()
    assert quality_classifier.keep_good(frame.limit(0), labels).count() == 0


def test_scores_are_normal_log_density_differences():
    rng = np.random.default_rng(0)
    spread = np.array([np.eye(2) * 2, [[1, 0.5], [0.5, 1]]])
    model = quality_classifier.Discriminant(np.array([30.0, 70.0]), np.array([[0.0, 0], [1, 1]]), spread)
    x = rng.normal(size=(20, 2))
    shrunk = [np.linalg.inv(f) @ np.linalg.inv(f).T for f in model.factors]
    log = [np.log(w) - 0.5 * (np.log(np.linalg.det(c)) + np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(c), x - m))
           for w, m, c in zip((0.3, 0.7), model.means, shrunk, strict=True)]
    assert np.allclose(model.score(x), 1 / (1 + np.exp(log[0] - log[1])))


def masked_model(docs):
    counted = masked_lm.word_counts(docs)
    words = masked_lm.frequent_words(counted)
    return counted, words, masked_lm.learn(docs, words)


def test_masked_model_prefers_the_corpus_order_of_words(spark):
    rng = random.Random(2)
    sentence = lambda: f"the {rng.choice(['cat', 'dog'])} of {rng.choice(['house', 'garden'])} is here"
    docs = [(i, " ".join(sentence() for _ in range(5))) for i in range(80)]
    shuffled = " ".join(rng.sample(docs[0][1].split(), len(docs[0][1].split())))
    odd = [(900, None), (901, " "), (902, shuffled), (903, "unseen wörd"), (None, "the cat")]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string")
    counted, words, views = masked_model(frame.where("doc_id is null or doc_id <> 902"))  # the shuffled text stays unseen
    for counts in masked_lm.window_counts(frame, words):
        assert counts.sum() == sum(len((t or "").split()) for _, t in docs + odd)
    got = {r["doc_id"]: r for r in masked_lm.score(frame, counted, words, views).collect()}
    assert len(got) == len(docs + odd)
    assert got[902]["mean_log_prob"] < got[0]["mean_log_prob"] - 1
    assert tuple(got[900])[1:] == tuple(got[901])[1:] == (0, 0.0, None) and got[None]["n_tokens"] == 2
    empty = frame.limit(0)
    assert masked_lm.score(empty, masked_lm.word_counts(empty), words, views).count() == 0


def test_every_word_has_its_own_chance_in_every_context(spark, monkeypatch):
    """The scores are those of a plain version that goes word by word, with dictionaries."""
    rng = random.Random(4)
    vocabulary = [prose("xx", 1, rng) + str(i) for i in range(200)]
    text = lambda n: " ".join(rng.choices(vocabulary, [200 - j for j in range(200)], k=n))
    docs = [(i, text(120)) for i in range(60)]
    docs += [docs[0], (900, "Été " * 3), (902, text(50) + " " + docs[1][1] + " " + text(50)), (903, text(20_000))]
    rare = docs[2][1].split()
    i, j = [k for k, w in enumerate(rare) if vocabulary.index(w) > 150][:2]
    rare[i], rare[j] = rare[j], rare[i]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int")
    monkeypatch.setattr(masked_lm, "FREQUENT", 240)  # so that some grouped words are frequent and some are not
    monkeypatch.setattr(masked_lm, "STEPS", 20)
    monkeypatch.setattr(masked_lm, "MORE_STEPS", 10)
    counted, words, views = masked_model(frame)
    chances = masked_lm.window_chances(views)
    assert masked_lm.VOCABULARY - 1 - masked_lm.GROUPS < len(words.place) < 200
    unseen = [(901, f"{vocabulary[0]} neverseen {vocabulary[199]}"), (904, " ".join(rare))]
    rows = [*docs, *unseen]
    got = masked_lm.score(spark.createDataFrame(rows, "doc_id long, text string"), counted, words, views).collect()

    seen = Counter(w for _, text in docs for w in text.lower().split())
    token = {w: words.look_up([w.encode()])[0][:, 0].tolist() for w in [*seen, "neverseen"]}
    assert len({tuple(t) for t in token.values()}) > 0.9 * len(token)
    size = masked_lm.VOCABULARY

    def pieces(text):
        found = text.lower().split()
        starts = masked_lm.passages(words.look_up([w.encode() for w in found])[2])[0].tolist()
        return [(a, tuple(found[a:b])) for a, b in zip(starts, [*starts[1:], len(found)], strict=True)]

    places = Counter(piece for _, text in rows for _, piece in pieces(text) if len(piece) >= masked_lm.SHORTEST)

    def likelihood(text):
        found, total = text.lower().split(), 0.0
        at = [[0] * masked_lm.VIEWS, *(token[w] for w in found), [0] * masked_lm.VIEWS]
        for start, piece in pieces(text):
            for i, w in enumerate(piece, start):
                chance = np.mean([chances[((v * size + at[i][v]) * size + at[i + 2][v]) * size + at[i + 1][v]]
                                  for v in range(masked_lm.VIEWS)], dtype=float)
                if token[w][0] <= masked_lm.GROUPS and (places[piece] < 2 or w.encode() in words.place):
                    chance *= max(seen[w], 1)
                total += math.log((1 + chance) / 2 if places[piece] > 1 else chance)
        return total

    want = sorted((i, len(t.split()), likelihood(t)) for i, t in rows)
    assert sorted((r["doc_id"], r["n_tokens"], r["log_likelihood"]) for r in got) == [
        (i, n, pytest.approx(x, rel=1e-4)) for i, n, x in want]
    mean = {r["doc_id"]: r["mean_log_prob"] for r in got}
    assert mean[0] > mean[3] + 1 and mean[902] > mean[3] + 0.5  # repeated texts and passages are recalled
    assert mean[904] != mean[2]


def test_masked_networks_give_every_context_a_distribution(spark):
    """Over all words of the corpus the probabilities between two neighbours add up to 1."""
    rng = random.Random(6)
    vocabulary = [prose("yy", 2, rng).replace(" ", "") + str(i) for i in range(300)]
    frame = spark.createDataFrame([(i, " ".join(rng.choices(vocabulary, k=200))) for i in range(40)], "doc_id long, text string")
    counted, words, views = masked_model(frame)
    chances = masked_lm.window_chances(views)
    every = [r["word"].encode() for r in counted.collect()]
    tokens, place, _ = words.look_up(every)
    counts = np.where((place >= 0) & (place < masked_lm.VOCABULARY - 1 - masked_lm.GROUPS), 1, words.counts[place])
    for left, right in [(0, 5), (7, 200), (250, 299)]:
        total = 0.0
        for view in range(masked_lm.VIEWS):
            context = (view * masked_lm.VOCABULARY + tokens[view, left]) * masked_lm.VOCABULARY + tokens[view, right]
            total += (chances[context * masked_lm.VOCABULARY + tokens[view]] * counts).sum() / masked_lm.VIEWS
        assert total == pytest.approx(1, abs=0.05)  # the rest is for the edge of a text and for empty groups
