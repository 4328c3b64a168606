import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from tributary.operators.analytics import exact_sum, grouped_sum, join_dimension, join_skewed, rank_desc, top_ranked


def brute_top(rows, k):
    out = {}
    for g, item, score in rows:
        above = sum(1 for g2, _, s2 in rows if g2 == g and s2 > score)
        if above + 1 <= k:
            out[(g, item)] = above + 1
    return out


def test_top_ranked_keeps_ties_like_brute_force(spark):
    rng = random.Random(7)
    # A hot group holding most rows, small scores so many ties reach the cut.
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(5)}", f"i{n}", rng.randrange(12))
            for n in range(800)]
    df = spark.createDataFrame(rows, "g string, item string, score int")
    got = {(r.g, r.item): r.rank for r in top_ranked(df, ["g"], "score", 5, item=["item"], buckets=7).collect()}
    assert got == brute_top(rows, 5)


def test_top_ranked_without_groups(spark):
    rows = [(None, f"i{n}", n % 9) for n in range(100)]
    df = spark.createDataFrame([(r[1], r[2]) for r in rows], "item string, score int")
    got = {r.item: r.rank for r in top_ranked(df, [], "score", 3, item=["item"]).collect()}
    assert got == {item: rank for (_, item), rank in brute_top(rows, 3).items()}


def test_grouped_sum_worked_example(spark):
    # Null keys group together; an all-null group sums to NULL; negative fares count.
    rows = [(10, 1, 1, 7.0), (10, 1, 1, 7.5), (10, 1, 1, -2.5), (10, 1, 2, 4.0), (10, 1, 2, None),
            (10, None, None, 1.0), (10, None, None, 2.0), (20, 2, 1, None)]
    df = spark.createDataFrame(rows, "pulocationid bigint, trip_type bigint, payment_type bigint, fare_amount double")
    got = grouped_sum(df, ["pulocationid", "trip_type", "payment_type"], "fare_amount", "total", scale=2)
    assert sorted(got.collect(), key=str) == sorted([
        Row(pulocationid=10, trip_type=1, payment_type=1, total=12.0),
        Row(pulocationid=10, trip_type=1, payment_type=2, total=4.0),
        Row(pulocationid=10, trip_type=None, payment_type=None, total=3.0),
        Row(pulocationid=20, trip_type=2, payment_type=1, total=None)], key=str)


def test_exact_sum_does_not_depend_on_partitioning(spark):
    values = [0.1 * (n % 17) + 0.01 for n in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    a = df.repartition(1).agg(exact_sum("v")).first()[0]
    b = df.repartition(13).agg(exact_sum("v")).first()[0]
    assert a == b


def test_join_dimension_broadcasts_only_small_sides(spark):
    fact = spark.range(1000).withColumn("k", F.col("id") % 10)
    dim = spark.range(10).withColumnRenamed("id", "k")
    small = join_dimension(fact, dim, ["k"])
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    big = join_dimension(fact, dim, ["k"], limit_bytes=0)
    assert big.count() == 1000


def test_a_hot_key_is_spread_over_tasks(spark):
    fact = spark.range(40_000).withColumn("k", F.when(F.col("id") % 10 < 3, 7).otherwise(F.col("id") % 5000))
    dim = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice")).union(spark.range(7, 8).selectExpr("id", "-1L"))
    want = sorted(map(tuple, fact.join(dim, "k", "left").select("id", "k", "twice").collect()), key=str)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = join_skewed(fact, dim, ["k"], ["id"], "left")
        assert sorted(map(tuple, joined.select("id", "k", "twice").collect()), key=str) == want
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(sizes) == 8 and sizes[-1] <= 2 * sizes[4]


def brute_rank(rows):
    """SQL rank() of score descending, NULLs last, within each group (NULL groups together)."""
    out = []
    for g, item, score in rows:
        peers = [s for g2, _, s in rows if g2 == g]
        if score is None:
            rank = sum(1 for s in peers if s is not None) + 1
        else:
            rank = sum(1 for s in peers if s is not None and s > score) + 1
        out.append((g, item, score, rank))
    return sorted(out, key=repr)


def test_rank_desc_matches_brute_force_with_hot_group(spark):
    rng = random.Random(11)
    # One hot group with most rows and many tied scores, NULL scores and a NULL group.
    rows = []
    for n in range(1500):
        g = rng.choice(["hot"] * 6 + ["a", "b", None])
        score = None if rng.random() < 0.05 else rng.randrange(40)
        rows.append((g, f"i{n}", score))
    rows += [("hot", "dup", 7), ("hot", "dup", 7), ("solo", "only", None)]
    df = spark.createDataFrame(rows, "g string, item string, score int")
    got = sorted(((r.g, r.item, r.score, r.rank) for r in rank_desc(df, ["g"], "score", blocks=5).collect()),
                 key=repr)
    assert got == brute_rank(rows)


def test_rank_desc_distinct_scores(spark):
    rows = [("x", f"i{n}", float(n)) for n in range(300)] + [("y", "z", 1.5)]
    df = spark.createDataFrame(rows, "g string, item string, score double")
    got = sorted(((r.g, r.item, r.score, r.rank) for r in rank_desc(df, ["g"], "score", blocks=8).collect()),
                 key=repr)
    assert got == brute_rank(rows)
