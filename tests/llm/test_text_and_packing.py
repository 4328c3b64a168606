"""Page texts, mixtures, packed sequences and the whole pipeline."""

import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tributary.llm import html_text, mixing, packing

ARTICLE = "<h1>Title</h1><p>First, a paragraph &amp; more,\n  with <b>bold</b> text.<p>Second one.<ul><li>item</ul>"
PAGES = {
    "template": (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>menu</a></nav><div class='ad'>Buy, now.</div>"
                 f"<article>{ARTICLE}</article><footer>&copy; foot</footer></body></html>",
                 "Title\nFirst, a paragraph & more, with bold text.\nSecond one.\nitem"),
    "no article element": (f"<body><header>Site</header><div id=content>{ARTICLE}</div><div class='sidebar'><p>Other, things, here.</div>"
                           "<section id='comments'><p>Nice, post, really, long, comment.</section>",
                           "Title\nFirst, a paragraph & more, with bold text.\nSecond one.\nitem"),
    "script with markup": ("<p>Before.<script>var t='</p><p>no</p>';</script><p>After.<!-- <p>no -->", "Before.\nAfter."),
    "cut off": ("<article><p>Whole text.</p><p>Half a sen &am</arti", "Whole text.\nHalf a sen &am"),
    "title in the article's header": ("<header>Site</header><article><header><h1>Own title</h1></header><p>Text.</article>", "Own title\nText."),
    "wrapper named after a sidebar": ("<div class='site has-sidebar'><article><p>Text.</article></div>", "Text."),
    "marked wrapper": ("<p>Shop</p><div class='social'><main><p>Text, more text.</main></div>", "Text, more text."),
    "marked wrapper without an article element": (f"<form id=search><div>{'<p>Some, long, text, of, it.' * 3}</div></form>",
                                                  "\n".join(["Some, long, text, of, it."] * 3)),
    "comments in code": ("<article><pre>x = 1 <span class='token comment'># one</span></pre><p>Use <code>y <span class='comment'># two</span></code>.</article>",
                         "x = 1 # one\nUse y # two."),
    "nested inline advert": ("<article><p>Text <span class=ad>buy <span>this</span> now</span>goes on.</article>", "Text goes on."),
    "comments as articles": ("<div id=content><p>Short text.</div><ol class=comment-list><li><article><p>Nice, long, very long, comment.</article></ol>", "Short text."),
    "one section outweighs the others": (
        f"<body><div><section><p>{'Long, text. ' * 40}</section><section><p>Short one.</section><h3>More</h3><ul><li>item</ul>"
        "<table><tr><td>cell</table><blockquote>Quoted.</blockquote><ul><li><a href=/>Other page</a></ul></div><div class=site-footer>foot</div>",
        "\n".join([("Long, text. " * 40).strip(), "Short one.", "More", "item", "cell", "Quoted."])),
    "anchor that never ends": ("<a name=top><article><h1>Title</h1><p>First, some text.<p>Second one.</article>", "Title\nFirst, some text.\nSecond one."),
    "link that never ends": ("<article><p>See <a href=/>this page<p>Some more text, not linked at all.<p>And more.</article>",
                             "See this page\nSome more text, not linked at all.\nAnd more."),
    "ids made from headings": ("<article><p>Text.<section id='discussion'><h2 id=search>Search</h2><p>We, the authors, think.</section>"
                               "<h2 id='menu'>Menu</h2><p>Soup and <span id=related>related</span> dishes.</article>",
                               "Text.\nSearch\nWe, the authors, think.\nMenu\nSoup and related dishes."),
    "adverts and comments by other names": (
        "<article><p>Text <a class='ad' href=/>buy this</a> goes on.</p>" + "".join(
            f"<div class='{name}'><p>Not, a part, of the article.</div>" for name in
            ("ad-slot", "google-ads", "post-comments", "user-comments", "newsletter-signup", "share-this")) + "<p>End.</article>", "Text goes on.\nEnd."),
    "empty": ("", ""), "null": (None, ""), "only a menu": ("<nav><a>x</a></nav>", ""), "bare text": ("just text < 5", "just text < 5"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("part", ["<span class=ad>text ", "<a href=/>text ", "<div>text ", "<p>text ", "<b class=ad>x</b> <i>text "])
def test_very_long_pages_take_seconds(part):
    started = time.perf_counter()
    assert html_text.main_text("<article>" + part * 100_000).count("text") == 100_000
    assert time.perf_counter() - started < 60


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, PAGES["template"][0], 0), (1, None, PAGES["template"][0], 0), (2, "u", None, 0)],
                                  "page_id long, url string, html string, text int")
    got = html_text.extract(pages).collect()
    assert sorted(r["n_chars"] for r in got) == [0, len(PAGES["template"][1]), len(PAGES["template"][1])]


def test_raked_weights_meet_all_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(f"s{i}", f"l{j}", str(k), int(rng.integers(50, 5000))) for i in range(5) for j in range(3) for k in range(2)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    targets = {d: mixing.tempered(cells, d, 0.3) for d in mixing.DIMENSIONS}
    raked = mixing.rake(cells, targets).toPandas()
    assert raked["weight"].sum() == pytest.approx(raked["tokens"].sum(), rel=1e-6)
    for d, target in targets.items():
        share = raked.groupby(d)["weight"].sum() / raked["weight"].sum()
        for r in target.collect():
            assert share[r[d]] == pytest.approx(r["share"], rel=0.02)


def test_mixture_has_its_shares_and_thins_out_large_groups(spark):
    rows = [(i, f"words number{i} of some text", "big" if i % 4 else None, "en", "t") for i in range(3000)] + [(None, None, None, None, "t")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, probability string")
    marked = mixing.mark_mixture(docs).toPandas()
    assert len(marked) == len(rows)
    natural = marked.groupby("source")["tokens"].sum() ** mixing.TEMPERATURE
    expected = (marked["tokens"] * marked["probability"]).groupby(marked["source"]).sum()
    assert np.allclose(expected / expected.sum(), natural / natural.sum(), atol=0.02)
    chance = marked.groupby("source")["probability"].mean()
    assert chance["big"] < chance[""]
    kept = mixing.sample_mixture(docs)
    assert kept.columns == docs.columns and kept.count() == marked["sampled"].sum()
    assert mixing.sample_mixture(docs.limit(0)).count() == 0


def test_sample_reaches_the_target_shares(spark):
    # one source has a third of all tokens, one language two thirds
    rows = [(i, f"text number {i} with some words", "big" if i % 3 == 0 else f"s{i // 3 % 20}", "en" if i // 60 % 3 else "de") for i in range(18000)]
    marked = mixing.mark_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).toPandas()
    sample = marked[marked["sampled"]]
    for d in mixing.DIMENSIONS:
        natural = marked.groupby(d)["tokens"].sum() ** mixing.TEMPERATURE
        share = sample.groupby(d)["tokens"].sum() / sample["tokens"].sum()
        assert (share - natural / natural.sum()).abs().max() < 0.015
    assert len(sample) > len(marked) / 3


def test_best_fit_takes_the_tightest_compatible_bin():
    lengths = np.array([70, 60, 30, 30, 25])
    bins, slots = packing.best_fit(lengths, np.array(["a", "b", "a", "c", "d"]), np.array([1, 2, 3, 2, 4]), 100)
    # the second "a" fits tightest beside the first and must pass on; the copy of text 2 too
    assert bins.tolist() == [0, 1, 1, 0, 2] and slots.tolist() == [0, 0, 1, 1, 0]


def test_packed_pieces_give_back_every_text(spark):
    rows = [(i, "é" * (i * 7 % 230) + str(i % 9), f"s{i % 6}") for i in range(300)] + [(900, None, None), (901, "", "s1"), (902, "x" * 99, "s1"), (903, "x" * 100, "s1")]
    got = packing.pack(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, slot int"), 100, 64).collect()
    texts, sequences, sources = defaultdict(dict), defaultdict(list), {i: s for i, _, s in rows}
    for r in got:
        texts[r["doc_id"]][r["start"]] = r["text"]
        sequences[r["sequence_id"]].append(r)
    assert {i: "".join(p for _, p in sorted(texts[i].items())) for i, *_ in rows} == {i: t or "" for i, t, _ in rows}
    assert sum(r["length"] for r in got) == sum(len(t or "") + 1 for _, t, _ in rows)
    for x in sequences.values():
        assert sum(r["length"] for r in x) <= 100
        assert sorted(r["slot"] for r in x) == list(range(len(x)))
        assert len({sources[r["doc_id"]] for r in x}) == len(x)
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tmp_dir):
    word = lambda i, j: f"{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[j % 10]}{'efghijklmn'[(i * j + j // 10) % 10]}"
    clean = {i: " ".join(word(i, j) for j in range(90 + i % 7)).capitalize() + "." for i in range(100)}
    junk = {200 + i: " ".join(word(i, j) + "$$$" for j in range(80)) for i in range(40)}
    rows = [(i, t, "en", f"s{i % 5}", len(t)) for i, t in (clean | junk).items()] + [(300, clean[0], "en", "s1", 1), (301, clean[1] + " x", "en", "s1", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in [*clean, *junk] if i % 2], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    out = corpus_pipeline.run(spark, tmp_dir)
    ids = {r["doc_id"] for r in out.select("doc_id").distinct().collect()}
    assert ids <= set(clean) and len(ids) > 75
    assert out.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(f"n > {packing.CAPACITY}").isEmpty()
