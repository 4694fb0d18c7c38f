"""Deal documents into shards of nearly equal bytes, keeping equal texts together.

Groups of equal texts are scheduled by longest processing time: from the largest
down, each goes to the shard with the least bytes so far, found through a heap.
Only large groups are scheduled one by one. The many small ones are first
gathered by hash into a fixed number of bundles, so the schedule has a bounded
length however many groups there are, while no group is ever split.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.tables import written

#: Bundles of small groups, and at most as many large groups, for each shard.
BUNDLES_PER_SHARD = 512

#: Rows numbered by one task.
BLOCK_ROWS = 1 << 20


def schedule(sizes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Longest processing time first: ``(size, kind, key)`` to ``(kind, key, shard)``, ties by kind and key."""
    loads = [(0, s) for s in range(shards)]
    placed = []
    for size, kind, key in sorted(sizes, key=lambda x: (-x[0], x[1], x[2])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((kind, key, shard))
    return placed


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 8 for the row, and shards get nearly
    equal sums of it. Rows with equal texts share a shard. Slots number each
    shard's rows from 0 without gaps. A null text has no bytes and a checksum of
    0; null texts are one group. Repeated rows each get a slot. An empty table
    gives an empty table.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("binary")
    rows = written(docs.select(
        "doc_id",
        (F.coalesce(F.length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
        F.monotonically_increasing_id().alias("row"),
    ), "shard-rows")

    groups = rows.groupBy("key").agg(F.sum("size").alias("size"))
    bundles = BUNDLES_PER_SHARD * shards
    large = (rows.agg(F.sum("size")).first()[0] or 0) / bundles
    item = F.when(F.col("size") > large, F.struct(F.lit(1).alias("kind"), F.col("key"))) \
        .otherwise(F.struct(F.lit(0).alias("kind"), F.pmod("key", F.lit(bundles)).alias("key")))
    # At most `bundles` groups exceed the mean, so at most twice as many rows reach the driver.
    items = groups.groupBy(item.alias("item")).agg(F.sum("size").alias("size")).select("size", "item.*").collect()
    placed = spark.createDataFrame(schedule([tuple(i) for i in items], shards), "kind int, key long, shard int")
    alone = placed.filter("kind = 1").select("key", F.col("shard").alias("own_shard"))
    bundled = placed.filter("kind = 0").select(F.col("key").alias("bundle"), F.col("shard").alias("bundle_shard"))
    dealt = rows.withColumn("bundle", F.pmod("key", F.lit(bundles))) \
        .join(F.broadcast(alone), "key", "left").join(F.broadcast(bundled), "bundle", "left") \
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard")) \
        .withColumn("block", F.floor(F.col("row") / BLOCK_ROWS))

    in_order = Window.partitionBy("shard").orderBy("block")
    starts = dealt.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")) \
        .select("shard", "block", (F.sum("n").over(in_order) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    return dealt.withColumn("place", place).join(starts, ["shard", "block"]) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
