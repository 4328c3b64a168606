"""Schema discovery, table registration, warehouse DDL and ad hoc SQL over the catalog."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.parse import DECIMAL_NUMBER, WHOLE_NUMBER, trimmed
from tributary.operators.cleanse import quote
from tributary.sources.files import matching_paths, read_csv

CRAWL_SCHEMA = "position int, column_name string, data_type string, is_partition boolean"


def _csv_types(df: DataFrame) -> list[str]:
    """Pick boolean, bigint, double or string per text column in one aggregate.

    Values are trimmed and empty ones ignored; a column with no values is string.
    """
    tests = []
    for i, c in enumerate(df.columns):
        t = trimmed(F.col(quote(c)).cast("string"))
        present = t.isNotNull() & (t != "")
        tests += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & F.lower(t).isin("true", "false")).alias(f"b{i}"),
            F.count_if(present & t.rlike(WHOLE_NUMBER)).alias(f"l{i}"),
            F.count_if(present & t.rlike(DECIMAL_NUMBER)).alias(f"d{i}"),
        ]
    row = df.select(*tests).first()
    out = []
    for i in range(len(df.columns)):
        n = row[f"n{i}"]
        if n == 0:
            out.append("string")
        elif row[f"b{i}"] == n:
            out.append("boolean")
        elif row[f"l{i}"] == n:
            out.append("bigint")
        elif row[f"d{i}"] == n:
            out.append("double")
        else:
            out.append("string")
    return out


def crawl_schema(spark: SparkSession, path: str, fmt: str = "csv", **options: Any) -> DataFrame:
    """Infer column names and types of the files under ``path``, as a crawler does.

    CSV is read as text and typed by pattern (see ``_csv_types``), names
    lower-cased; JSON and Parquet use Spark's own inference. The keys of
    ``key=value`` folders are columns too, after those of the files. Returns rows
    of (position, column_name, data_type, is_partition).
    """
    def read(**more: Any) -> DataFrame:
        if fmt == "csv":
            return read_csv(spark, path, **options, **more)
        return spark.read.format(fmt).options(**options, **more).load(path)

    partitions = folder_keys(spark, path)
    raw = read() if partitions else read(recursiveFileLookup="true")
    if fmt == "csv":
        names, types = [c.lower() for c in raw.columns], _csv_types(raw)
    else:
        names, types = raw.columns, [f.dataType.simpleString() for f in raw.schema.fields]
    rows = [(i + 1, n, t, raw.columns[i] in partitions) for i, (n, t) in enumerate(zip(names, types))]
    return spark.createDataFrame(rows, CRAWL_SCHEMA)


def folder_keys(spark: SparkSession, path: str) -> list[str]:
    """The keys of the ``key=value`` folders below ``path``, outermost first."""
    keys: list[str] = []
    while found := matching_paths(spark, "/".join([path.rstrip("/"), *(f"{k}=*" for k in keys), "[!_.]*=*"])):
        keys.append(found[0].rsplit("/", 1)[1].split("=", 1)[0])
    return keys


def schema_from_crawl(crawl: DataFrame) -> T.StructType:
    """The Spark schema a crawl describes (a handful of rows, one per column)."""
    rows = sorted(crawl.collect(), key=lambda r: r["position"])
    return T.StructType([
        T.StructField(r["column_name"], T._parse_datatype_string(r["data_type"]), True)
        for r in rows
    ])


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a catalog database if missing, keeping its files at ``location``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{loc}")


def register_table(
    spark: SparkSession,
    path: str,
    fmt: str,
    database: str,
    table: str | None = None,
    schema: T.StructType | None = None,
    options: Mapping[str, str] | None = None,
    partitioned: bool = False,
) -> str:
    """Create or update an external table over files at ``path``; return its name.

    The table name defaults to the last path segment (``data/raw/green`` is
    ``green``). A partitioned table is partitioned by the keys of its ``key=value``
    folders and has its partitions recovered, since it would otherwise read no
    rows; registering it again adds new folders.
    """
    name = f"{quote(database)}.{quote(table or path.rstrip('/').rsplit('/', 1)[-1])}"
    plain = name.replace("`", "")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if partitioned and schema is not None:
        literal = lambda text: "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        settings = ", ".join(f"{literal(k)} = {literal(v)}" for k, v in (options or {}).items())
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} {f'OPTIONS ({settings})' if settings else ''} "
                  f"PARTITIONED BY ({', '.join(map(quote, folder_keys(spark, path)))}) LOCATION {literal(path)}")
    else:
        spark.catalog.createTable(plain, path=path, source=fmt, schema=schema, **dict(options or {}))
    if partitioned:
        spark.catalog.recoverPartitions(plain)
    return plain


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """A registered table by database and name."""
    return spark.table(f"{quote(database)}.{quote(table)}")


def ensure_table(spark: SparkSession, name: str, schema: str, location: str | None = None) -> None:
    """Create ``name`` with the DDL column list ``schema`` if it does not exist yet."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{loc}")


def query(spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ad hoc SQL over the registered tables, with named parameters (``:name``)."""
    return spark.sql(sql, args=dict(args) if args else None)
