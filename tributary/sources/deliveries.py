"""Take landed files into a table, and take them again when they are replaced in place.

A file stream remembers names only, so a corrected file under an old name would never be
read. Here the table keeps a list of the files it took with their sizes and times of
change. Each run reads the files that are new or differ from that list, writes their rows
to a folder ``delivery=<n>`` and then lists them. A delivery counts from that moment on; one
that stopped before is written anew by the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sinks.files import write_parquet
from tributary.sources.files import matching_paths

FILES = "file string, changed_at timestamp, size bigint, delivery int"


def _plain(path: str) -> Column:
    """A path without its scheme, which Spark writes in several ways."""
    return F.regexp_replace(path, "^[a-z0-9]+:/+", "/")


def _taken(spark: SparkSession, table: str) -> DataFrame:
    """The last listed state of every file that was taken."""
    complete = [p.rsplit("/", 1)[0] for p in matching_paths(spark, f"{table}/_files/delivery=*/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], FILES)
    listed = spark.read.schema(FILES).option("basePath", f"{table}/_files").parquet(*complete)
    return listed.groupBy("file").agg(F.max_by(F.struct("changed_at", "size", "delivery"), "delivery").alias("last")).select("file", "last.*")


def take_deliveries(spark: SparkSession, glob: str, table: str, read: Callable[[list[str]], DataFrame]) -> int:
    """Bring the files that match ``glob`` into ``table``; returns how many were new or replaced.

    ``read`` makes typed rows of a list of files and must keep the files' ``_metadata``,
    as readers and plain selections of their columns with ``_metadata`` do.
    """
    taken = _taken(spark, table)
    present = (spark.read.format("binaryFile").load(glob)  # contents are not read
               .select(F.col("path"), _plain("path").alias("file"), F.col("modificationTime").alias("changed_at"), F.col("length").alias("size")))
    changed = present.join(taken, ["file", "changed_at", "size"], "left_anti").collect()  # one small row a file
    if not changed:
        return 0
    number = 1 + (taken.agg(F.max("delivery")).first()[0] or 0)
    rows = read([r["path"] for r in changed]).withColumn("file", _plain("_metadata.file_path")).drop("_metadata")
    write_parquet(rows, f"{table}/delivery={number}")
    listed = spark.createDataFrame([(r["file"], r["changed_at"], r["size"]) for r in changed], "file string, changed_at timestamp, size bigint")
    write_parquet(listed.coalesce(1), f"{table}/_files/delivery={number}")
    return len(changed)


def read_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """The rows of every file's last delivery."""
    last = _taken(spark, table).select("file", "delivery")
    return spark.read.parquet(table).join(last, ["file", "delivery"], "left_semi").drop("file", "delivery")
