"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read again.

    It cuts the lineage, so that a lost executor replays nothing before it, and
    gives the optimizer the real size, so that only small tables are broadcast.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column in ``taken`` has it."""
    names = {x.lower() for x in taken}
    while name.lower() in names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where a lambda reads it per element."""
    return F.transform(F.array(value), body)[0]
