"""Counts, host verdicts and shards against brute force."""

import re
import zlib
from collections import Counter, defaultdict

from tributary.llm import quality_rules, sharding

TEXTS = ["", None, "one", "a b c a b c", "a a a a", "x\n\nx \nx\n y | z # & >", "tab\tand\x0bfeed joined", "día día día ñ",
         "the cat sat on the mat and the cat sat on the rug " * 9]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, failed int")
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(got[i][c] for c in quality_rules.COUNTS) == counts(text), text
        n, *_, repeated = counts(text)
        assert got[i]["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def test_bad_hosts_take_their_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(60))
    bad = " ".join(f"w{i}###" for i in range(60))  # enough words, too many symbols
    rows = [(i, good, "fine") for i in range(40)] + [(100 + i, bad, "junk") for i in range(39)] + [(150, good, "junk")]
    rows += [(200, bad, "tiny"), (201, good, "fine"), (202, good, None)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), limit=0.9).collect()}
    assert len(kept) == len(rows)
    assert kept[0] and kept[202] and not kept[100] and not kept[150]


def test_shards_are_balanced_contiguous_and_gapless(spark, tmp_dir):
    rows = [(i, "é" * (i % 50)) for i in range(500)] + [(None, None), (None, "a"), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, shard int").repartition(6)
    got = sharding.assign_shards(docs, 5).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in got if r["doc_id"] is not None) == sorted(
        (i, 8 + len(t.encode()), zlib.crc32(t.encode())) for i, t in rows if i is not None)
    shards = defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    assert sorted(shards) == list(range(5))
    sizes = [sum(r["size"] for r in x) for x in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)
    key = lambda r: -1 if r["doc_id"] is None else r["doc_id"]
    for n, x in shards.items():
        assert sorted(r["slot"] for r in x) == list(range(len(x)))
        assert n == 0 or min(map(key, x)) >= max(map(key, shards[n - 1]))
    assert sharding.assign_shards(docs.limit(0), 5).count() == 0
    sharding.write_shards(docs.drop("shard"), f"{tmp_dir}/shards", 5)
    assert spark.read.parquet(f"{tmp_dir}/shards").groupBy("shard").count().count() == 5
    assert spark.read.parquet(f"{tmp_dir}/shards").count() == len(rows)
