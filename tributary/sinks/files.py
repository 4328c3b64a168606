"""Writers: Parquet and CSV zones, catalog tables, and the warehouse load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.cleanse import quote


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write Parquet. With ``partition_by`` an overwrite replaces only the partitions written.

    Partitioned writes first ``rebalance`` by the partition columns, so a task
    writes few files per partition and a large partition is split over tasks.
    """
    writer_df = df.hint("rebalance", *[quote(c) for c in partition_by]) if partition_by else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def write_table(
    df: DataFrame,
    name: str,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    buckets: int = 64,
) -> None:
    """Write Parquet at ``path`` and register it as catalog table ``name`` in one step.

    With ``bucket_by`` rows are stored in ``buckets`` by these columns, so later sums by
    them, and joins with a table bucketed alike, need no shuffle. Rows are dealt to
    their buckets first, so that each bucket is one file.
    """
    if bucket_by:
        df = df.repartition(buckets, *[F.col(quote(c)) for c in bucket_by])
    writer = df.write.mode(mode).format("parquet").option("path", path)
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] | None = None,
    index_col: str | None = None,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Replace a CSV dataset: header, values kept as they are, rows in ``order_by`` order.

    ``index_col`` becomes the leading column with an empty header name. Arrays
    and structs are written as JSON text. With ``partition_by`` each partition's
    rows are written by one task in order; otherwise a global sort writes
    ordered part files, or one file with ``single_file`` (for small results).
    """
    cols = [F.col(quote(c)) for c in df.columns]
    out = df.select(*[
        F.to_json(c).alias(name) if dtype.startswith(("array", "struct", "map")) else c
        for c, (name, dtype) in zip(cols, df.dtypes)
    ])
    if index_col is not None:
        rest = [c for c in out.columns if c != index_col]
        out = out.select(F.col(quote(index_col)).alias(""), *[F.col(quote(c)) for c in rest])
    order = [F.col(quote(c if c != index_col else "")) for c in (order_by or [])]
    if partition_by:
        out = out.repartition(*[F.col(quote(c)) for c in partition_by])
        if order:
            out = out.sortWithinPartitions(*order)
    elif order:
        out = out.orderBy(*order)
    if single_file:
        out = out.coalesce(1)
    writer = (out.write.mode("overwrite")
              .option("header", True)
              .option("escape", '"')
              .option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def load_table(
    spark: SparkSession,
    prefix: str,
    name: str,
    mode: str = "append",
    jdbc_url: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Bulk-load every Parquet file below ``prefix`` into existing table ``name`` by position.

    The load is positional, as a warehouse copy is, so the column count must
    match and each column must cast safely to the table's type. ``mode='overwrite'``
    replaces the table's rows, which makes a rerun leave it unchanged.

    Without ``jdbc_url`` the table is a catalog table. With it, ``name`` is a
    table in that database (``properties`` carry user, password, driver); its
    column types are read from the database and the rows are written by every
    task in parallel. An overwrite truncates the table rather than dropping it,
    so the table created by the warehouse DDL keeps its definition.
    """
    src = spark.read.option("recursiveFileLookup", True).parquet(prefix)
    props = dict(properties or {})
    if jdbc_url is None:
        target = spark.table(name)
    else:
        target = spark.read.jdbc(jdbc_url, name, properties=props)
    if len(src.columns) != len(target.columns):
        raise ValueError(f"{prefix} has {len(src.columns)} columns, {name} has {len(target.columns)}")
    cast = src.select(*[
        F.col(quote(s)).cast(t.dataType).alias(t.name)
        for s, t in zip(src.columns, target.schema.fields)
    ])
    if jdbc_url is None:
        cast.write.insertInto(name, overwrite=(mode == "overwrite"))
    else:
        (cast.write.mode(mode).option("truncate", mode == "overwrite")
         .jdbc(jdbc_url, name, properties=props))
