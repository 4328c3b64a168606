"""Readers for landed files: CSV, JSON documents, Parquet, partitioned and globbed layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` kept in ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    multi_line: bool = False,
    encoding: str = "UTF-8",
    **options: str,
) -> DataFrame:
    """Raw CSV with a header, read as text unless a schema is given.

    Doubled quotes inside quoted fields are read as one quote, white space is
    kept, and a header that does not match the schema's names is an error
    rather than a silent column swap. ``multi_line`` allows quoted line breaks
    but makes each file one split, so use it only where values span lines.
    """
    reader = (spark.read.option("header", True)
              .option("escape", '"')
              .option("multiLine", multi_line)
              .option("encoding", encoding)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("enforceSchema", False)
              .option("mode", "PERMISSIVE"))
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json_documents(
    spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Files that each hold one (pretty-printed) JSON document, one row per file."""
    reader = spark.read.option("multiLine", True)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str | list[str], merge_schema: bool = False) -> DataFrame:
    """A Parquet dataset; ``merge_schema`` unions the schemas of files written in batches."""
    paths = path if isinstance(path, list) else [path]
    return spark.read.option("mergeSchema", merge_schema).parquet(*paths)


def read_partitioned(
    spark: SparkSession,
    path: str,
    fmt: str,
    where: Column | str | None = None,
    schema: T.StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """A ``key=value`` directory layout with its keys as columns.

    A ``where`` on the keys prunes whole directories before any file is opened
    (``PartitionFilters`` in the plan).
    """
    reader = spark.read.format(fmt).option("basePath", path)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.where(where) if where is not None else df


def read_matching(
    spark: SparkSession, root: str, pattern: str, fmt: str,
    schema: T.StructType | str | None = None, **options: str,
) -> DataFrame:
    """Every file below ``root``, at any depth, whose name matches the glob ``pattern``."""
    reader = (spark.read.format(fmt)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", pattern))
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root)


def matching_paths(spark: SparkSession, glob: str) -> list[str]:
    """Files and folders that match ``glob``, a path pattern."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(glob)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(found.getPath()) for found in fs.globStatus(hadoop_path) or []]


def files_exist(spark: SparkSession, glob: str) -> bool:
    """Whether any file matches ``glob`` (a path pattern, directories included)."""
    return bool(matching_paths(spark, glob))
