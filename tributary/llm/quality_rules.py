"""Quality rules judged per document and per host.

Each document's text gives a few counts. Documents that break a base rule go.
Further rules are too noisy to judge a single document by, so their failures
are counted per host: a host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to the hosts' own rates, which keeps a few bad
pages on a small host from condemning it. Documents of a rejected host go too.

Everything runs as built-in column functions; no text leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import documents, let, stored

SPACE = r"\x20\x09-\x0D"
MIN_WORDS = 50
#: A host is rejected when its shrunk failure rate is above this.
HOST_LIMIT = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column) -> Column:
    """Words of an array that lie in a three-word window occurring at least twice in it."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def again(sorted_windows: Column) -> Column:
        """Start positions of windows that stand beside an equal one in sorted order."""
        return F.transform(
            F.filter(sorted_windows, lambda w, k: (k > 0) & (w["h"] == F.get(sorted_windows, k - 1)["h"])
                     | F.coalesce(w["h"] == F.get(sorted_windows, k + 1)["h"], F.lit(False))),
            lambda w: w["i"])

    # each window adds the words that the one before it doesn't cover
    covered = lambda starts: F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(3))).alias("n")),
        lambda s: s["n"])
    return covered(F.sort_array(let(F.sort_array(windows), again)))


def text_counts(text: Column) -> Column:
    """The counts in ``COUNTS`` of a text, as a struct of longs; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_failed() -> Column:
    """Any rule: the base rules, many symbols, many repeated lines, or words of odd length."""
    return (base_failed() | (10 * F.col("n_symbols") > F.col("n_words")) | (20 * F.col("n_dup_lines") > F.col("n_words"))
            | ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")))


def host_verdicts(judged: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """Per host: documents, failure rate shrunk by an empirical beta prior, and whether it passes.

    ``judged`` has host and failed. The prior's mean and weight come from the
    mean and variance of the hosts' rates (method of moments); with one host,
    or rates that don't differ, the prior weighs as much as the mean host.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg("n").alias("size"))
    weight = F.when(F.col("spread") > 0, F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(1.0))
                    ).otherwise(F.col("size"))
    return (hosts.crossJoin(F.broadcast(prior))  # the prior is a single row
            .withColumn("host_rate", (F.col("bad") + weight * F.col("mean")) / (F.col("n") + weight))
            .select("host", "n", "host_rate", (F.col("host_rate") <= limit).alias("host_passes")))


def judge_documents(docs: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text and the ``host`` column) with counts and verdict.

    Returns doc_id, the counts in ``COUNTS``, base_failed, host_rate and kept.
    Documents without a host are judged together as one host. Other columns
    are ignored; repeated rows are judged one by one.
    """
    counted = docs.select("doc_id", F.col(host).cast("string").alias("host"), text_counts(F.col("text")).alias("c"))
    judged = stored(counted.select("doc_id", "host", "c.*").withColumns(
        {"base_failed": base_failed(), "failed": rule_failed()}), "judged")
    # stored first, so that adaptive execution can split the join where one host has very many documents
    hosts = stored(host_verdicts(judged, limit), "host-verdicts").withColumnRenamed("host", "judged_host")
    return (judged.join(hosts, judged["host"].eqNullSafe(hosts["judged_host"]))
            .select("doc_id", *COUNTS, "base_failed", "host_rate", (~F.col("base_failed") & F.col("host_passes")).alias("kept")))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it stays, with its source as the host."""
    return judge_documents(documents(spark, folder))
