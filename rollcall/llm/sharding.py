"""Shards of near-equal bytes that keep equal texts together.

Longest processing time first: groups of equal texts, largest first, go to
the least-loaded shard, which a heap finds.  A corpus has far too many groups
for one heap, so only a bounded number of items meets it: each group of at
least ``1 / (n_shards * items_per_shard)`` of all bytes is an item, and the
smaller groups are first gathered into ``n_shards * items_per_shard`` items by
a hash of their text.  There are never more than twice that many items, and a
shard exceeds the mean by less than its last item unless one group alone does.

NULL texts are empty and form one group.  Repeated rows belong to one group
and get a slot each; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.ranking import ordinal_within
from rollcall.llm.common import id_and_text, table, written

#: Bytes that a row takes besides its text.
ROW_OVERHEAD = 16
ITEMS_PER_SHARD = 500


def longest_first(sizes: dict, n_shards: int) -> dict:
    """Item to shard: items by falling size, each to the least-loaded shard (the lowest-numbered of equals)."""
    loads = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for item in sorted(sizes, key=lambda k: (-sizes[k], k)):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + sizes[item], shard))
    return placed


def plan_shards(docs: DataFrame, n_shards: int, items_per_shard: int = ITEMS_PER_SHARD,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, text_key, shard, slot`` for every row.

    ``slot`` numbers a shard's rows from 0 by document id.
    """
    spark = docs.sparkSession
    rows = written(id_and_text(docs, id_col, text_col).select(
        "doc_id", (F.octet_length("text") + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.md5("text").alias("text_key")), "shard-rows")
    groups = written(rows.groupBy("text_key").agg(F.sum("size").alias("bytes")), "shard-groups")
    n_items = n_shards * items_per_shard
    least = (groups.agg(F.sum("bytes")).first()[0] or 0) / n_items
    # The item of a small group is a number, that of a large group its text key.
    item = F.when(F.col("bytes") >= least, F.col("text_key")).otherwise(
        F.pmod(F.xxhash64("text_key"), F.lit(n_items)).cast("string"))
    items = groups.withColumn("item", item)
    sizes = {r["item"]: r["bytes"] for r in items.groupBy("item").agg(F.sum("bytes").alias("bytes")).collect()}
    placed = spark.createDataFrame(sorted(longest_first(sizes, n_shards).items()), "item string, shard int")
    by_text = items.join(F.broadcast(placed), "item").select("text_key", "shard")  # at most 2 * n_items rows
    sharded = rows.join(by_text, "text_key").select("doc_id", "size", "text_crc32", "text_key", "shard")
    return ordinal_within(sharded, ["shard"], ["doc_id", "text_key"], "ordinal").select(
        "doc_id", "size", "text_crc32", "text_key", "shard", (F.col("ordinal") - 1).cast("long").alias("slot"))


def write_shards(docs: DataFrame, plan: DataFrame, path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write ``doc_id, text, slot`` into one folder per shard, ordered by slot inside each file."""
    texts = id_and_text(docs, id_col, text_col).withColumn("text_key", F.md5("text"))
    # Fully repeated rows are interchangeable: one text serves all their slots.
    texts = texts.dropDuplicates(["doc_id", "text_key"]).withColumnRenamed("doc_id", "d").withColumnRenamed("text_key", "k")
    joined = plan.join(texts, plan["doc_id"].eqNullSafe(texts["d"]) & (plan["text_key"] == texts["k"]))
    (joined.select("doc_id", "text", "slot", "shard").repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of near-equal bytes."""
    return plan_shards(table(spark, tables_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
