"""Balanced contiguous shards from global prefix sums of document sizes.

Documents are put in id order over range partitions. Each partition's total
gives the next one its offset, so a document's global byte position is that
offset plus a running sum inside its own partition. Cutting the positions at
equal targets gives contiguous shards whose sizes differ by about one document.
Only ids, sizes and checksums are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.common import documents, stored, unused

SHARDS = 24
ROW_BYTES = 8  # what a document takes besides its text


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its shard and its place in it.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard
    (0 to ``shards`` - 1) and slot (0, 1, ... within the shard, in doc_id
    order). A null text counts as empty; null ids come first; repeated rows
    each get a slot of their own. Other columns are ignored. An empty table
    gives an empty result; with fewer documents than shards some stay empty.
    """
    sized = docs.select(
        F.col("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.monotonically_increasing_id().alias("seq"))
    # seq splits even a single id that fills many rows over several partitions
    order = ["doc_id", "size", "text_crc32", "seq"]
    placed = stored(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard-order")

    # one row per partition, so this window and the broadcast stay small at any input size
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
               .select("part",
                       F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                       F.sum("part_bytes").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positions = (placed.withColumns({"through": F.sum("size").over(inside), "nth": F.row_number().over(inside)})
                 .join(F.broadcast(offsets), "part")
                 .withColumn("row", F.col("rows_before") + F.col("nth"))
                 # the shard in which the middle of the document falls
                 .withColumn("shard", F.expr(f"(2 * (bytes_before + through) - size) * {shards} div (2 * total)").cast("int")))
    firsts = positions.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (positions.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` to ``path`` with one ``shard=n`` folder per shard.

    Rows that repeat a doc_id go where the first of them goes.
    """
    shard = unused(docs.columns, "shard")
    places = (assign_shards(docs, shards).groupBy("doc_id").agg(F.min("shard").alias(shard))
              .withColumnRenamed("doc_id", "placed_id"))
    (docs.join(places, docs["doc_id"].eqNullSafe(places["placed_id"])).drop("placed_id")
     .hint("rebalance", shard).write.partitionBy(shard).parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 24 near-equal ones by bytes, with its slot in it."""
    return assign_shards(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
