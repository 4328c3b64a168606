"""Joins, aggregates, sorts and ranked reports.

Aggregates are plain ``groupBy().agg()`` (partial aggregation before the
shuffle). Money sums run in decimal so the result doesn't depend on how rows
fall into partitions. Top-k reports rank within hash buckets first, so no task
ever sorts a whole (possibly skewed) group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.cleanse import quote
from tributary.session import cut_lineage

# Default byte bound for broadcasting a dimension table.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def exact_sum(c: Column | str, scale: int = 6) -> Column:
    """Sum a double column exactly: each value as decimal(28, scale), summed, back to double.

    A double sum depends on the order rows arrive in; a decimal sum does not.
    What the decimal can't hold of a value (beyond its range, or finer than its
    scale) is summed as double and added, so no amount is lost. NULLs are
    ignored and an all-NULL group gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    exact, rest = exact_parts(col, scale)
    return F.when(F.count(col) > 0, F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest))


def exact_parts(col: Column, scale: int = 6) -> tuple[Column, Column]:
    """A double as a decimal, and what the decimal lacks of it as a double (mostly 0)."""
    exact = col.try_cast(f"decimal(28,{scale})")
    return exact, col - F.coalesce(exact.cast("double"), F.lit(0.0))


# The optimizer's estimate of the rows that one task should group, and of those it may
# group once there are MANY_PIECES. Parquet is many times smaller than its rows in memory.
PIECE_BYTES = 512 * 1024
LARGE_PIECE_BYTES = 96 * PIECE_BYTES
# Up to so many partitions, a shuffle is written without holding its rows in memory.
MANY_PIECES = 200


def deal_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with rows of equal ``keys`` together, in as many partitions as its size asks for.

    Grouping by ``keys``, or by more columns, then needs no other shuffle, and a task's
    memory doesn't grow with the table. It suits keys that repeat little: their
    rows travel one by one, where a plain aggregate first combines them in each task.
    """
    size = plan_size_bytes(df) or 0
    known = size if size < 1 << 50 else 0  # the optimizer says so much of what it can't estimate
    pieces = max(min(known // PIECE_BYTES, MANY_PIECES), min(known // LARGE_PIECE_BYTES, 50 * MANY_PIECES),
                 df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(pieces, *[F.col(quote(k)) for k in keys])


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def drop_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key`` where rows sharing a key are copies of each other.

    Variable-width columns (text, nested) join the grouping key and fixed-width
    ones are carried with ``first``, so the de-duplication runs as a hash
    aggregate; ``dropDuplicates`` would fall back to a sort-based aggregate
    whenever a text column rides along. Few rows have copies, so they are dealt
    out first instead of being combined in each task.
    """
    df = deal_rows(df, key)
    fixed = [f.name for f in df.schema.fields if f.name not in key
             and (isinstance(f.dataType, _FIXED_WIDTH)
                  or (isinstance(f.dataType, T.DecimalType) and f.dataType.precision <= 18))]
    groups = [c for c in df.columns if c not in fixed]
    if not fixed:
        return df.select(*[F.col(quote(c)) for c in groups]).distinct()
    out = df.groupBy(*[F.col(quote(c)) for c in groups]).agg(
        *[F.first(F.col(quote(c))).alias(c) for c in fixed])
    return out.select(*[F.col(quote(c)) for c in df.columns])


def plan_size_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df``'s optimized plan, or None if unknown."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only below ``limit_bytes``.

    The size comes from the optimizer's estimate of the dimension's plan; above
    the bound (or unknown) the join is left to Catalyst and adaptive execution,
    which pick sort-merge or shuffle-hash.
    """
    size = plan_size_bytes(dim)
    side = F.broadcast(dim) if size is not None and size <= limit_bytes else dim
    return fact.join(side, on, how)


def join_skewed(fact: DataFrame, dim: DataFrame, keys: Sequence[str], spread_by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension too large to broadcast, when few keys hold very many facts.

    Facts of such a hot key are dealt by ``spread_by``, columns that tell them apart,
    into pieces of a fraction of a task's share, and only the dimension rows of hot keys
    are repeated, once for each piece. ``how`` is inner or left.
    """
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [F.col(quote(k)) for k in keys]
    counts = cut_lineage(fact.groupBy(*names).agg(F.count(F.lit(1)).alias("__n")))
    piece = max((counts.agg(F.sum("__n")).first()[0] or 0) // (4 * partitions), 1)
    hot = counts.where(F.col("__n") > piece).select(*names, F.ceil(F.col("__n") / piece).cast("int").alias("__pieces"))
    hot = F.broadcast(hot)  # fewer than four rows a partition
    pieces = F.coalesce("__pieces", F.lit(1))
    spread = fact.join(hot, list(keys), "left").withColumn(
        "__piece", F.pmod(F.xxhash64(*[F.col(quote(c)) for c in spread_by]), pieces).cast("int")).drop("__pieces")
    repeated = dim.join(hot, list(keys), "left").withColumn("__piece", F.explode(F.sequence(F.lit(0), pieces - 1))).drop("__pieces")
    return spread.join(repeated, [*keys, "__piece"], how).drop("__piece")


def grouped_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    alias: str,
    scale: int | None = None,
) -> DataFrame:
    """Sum ``value`` by ``keys``; NULL keys group together; an all-NULL group gives NULL.

    ``scale`` sums exactly as decimal with that many fraction digits.
    """
    agg = exact_sum(value, scale) if scale is not None else F.sum(F.col(quote(value)))
    return df.groupBy(*[F.col(quote(k)) for k in keys]).agg(agg.alias(alias))


def summarize(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: dict[str, Column],
    where: Column | str | None = None,
) -> DataFrame:
    """Grouped measures for a dashboard: ``measures`` maps output names to aggregates."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(*[F.col(quote(d)) for d in dimensions]).agg(
        *[m.alias(name) for name, m in measures.items()]
    )


def with_position(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with its 1-based ``position`` when all rows are sorted together by ``order``.

    Rows are dealt out by range and numbered inside each range; the rows of the
    ranges before it, one number per range, give each range its start.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
              .select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    nth = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return (ranged.withColumn("__nth", nth).join(F.broadcast(starts), "__range")
            .select((F.col("__start") + F.col("__nth")).alias("position"), *[F.col(quote(c)) for c in df.columns]))


def top_ranked(
    df: DataFrame,
    groups: Sequence[str],
    score: str,
    k: int,
    rank: str = "rank",
    item: Sequence[str] | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``, ties at the cut kept.

    ``rank`` is 1 plus the number of rows of the group with a greater ``score``.
    A row of rank at most k overall also has rank at most k within any subset
    of its group, so each group is first cut down inside ``buckets`` hash
    buckets of ``item``; only those candidates meet in one window per group.
    """
    item_cols = list(item) if item is not None else [c for c in df.columns if c not in groups]
    salt = F.pmod(F.xxhash64(*[F.col(quote(c)) for c in item_cols]), F.lit(buckets))
    group_cols = [F.col(quote(g)) for g in groups]
    order = F.col(quote(score)).desc()
    local = Window.partitionBy(*group_cols, F.col("__bucket")).orderBy(order)
    candidates = (df.withColumn("__bucket", salt)
                  .withColumn("__local", F.rank().over(local))
                  .where(F.col("__local") <= k)
                  .drop("__bucket", "__local"))
    final = Window.partitionBy(*group_cols).orderBy(order)
    return (candidates.withColumn(rank, F.rank().over(final).cast("int"))
            .where(F.col(rank) <= k))



def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str,
                    broadcast_right: bool = False) -> DataFrame:
    """Join on equal ``keys`` where NULL matches NULL; keeps ``left``'s key columns."""
    renamed = right.withColumnsRenamed({k: f"__r{i}" for i, k in enumerate(keys)})
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = [left[quote(k)].eqNullSafe(F.col(f"__r{i}")) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).drop(*[f"__r{i}" for i in range(len(keys))])


def rank_desc(
    df: DataFrame,
    groups: Sequence[str],
    score: str,
    rank: str = "rank",
    blocks: int = 64,
    accuracy: int = 10000,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """``df`` with SQL ``rank()`` of ``score`` descending (NULLs last) within ``groups``.

    A window would sort each whole group in one task. Here rows are first
    counted per (group, score), map-side, so tied rows collapse. Each group's
    distinct scores are cut into about ``blocks`` value ranges at approximate
    quantiles. A score's rank is 1 plus the rows in higher ranges (a window
    over at most ``blocks + 1`` rows per group) plus the rows with a greater
    score in its own range (a window over one range). The cut points only
    decide how the work is split; the ranks are exact. NULL group keys form a
    group of their own, as in a window.
    """
    group_cols = [F.col(quote(g)) for g in groups]
    values = df.groupBy(*group_cols, F.col(quote(score)).alias("__s")).agg(
        F.count(F.lit(1)).alias("__n"))
    fractions = [i / blocks for i in range(1, blocks)]
    cuts = values.groupBy(*group_cols).agg(
        F.percentile_approx("__s", fractions, accuracy).alias("__cuts"))
    size = plan_size_bytes(cuts)
    small = size is not None and size <= limit_bytes
    # Higher scores fall in lower-numbered ranges; NULL scores come after all ranges.
    block = F.when(F.col("__s").isNull(), F.lit(blocks)).otherwise(
        F.size(F.filter(F.coalesce(F.col("__cuts"), F.array()), lambda c: c > F.col("__s"))))
    valued = (_join_null_safe(values, cuts, groups, "left", small)
              .withColumn("__block", block).drop("__cuts"))
    per_block = valued.groupBy(*group_cols, "__block").agg(F.sum("__n").alias("__bn"))
    before = Window.partitionBy(*group_cols).orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_block.select(*group_cols, "__block",
                               F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__above"))
    inside = (Window.partitionBy(*group_cols, F.col("__block"))
              .orderBy(F.col("__s").desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (_join_null_safe(
        valued.withColumn("__greater", F.coalesce(F.sum("__n").over(inside), F.lit(0))),
        offsets, [*groups, "__block"], "inner")
        .select(*group_cols, F.col("__s").alias(score),
                (F.col("__above") + F.col("__greater") + 1).cast("int").alias(rank)))
    return _join_null_safe(df, ranked, [*groups, score], "left")
