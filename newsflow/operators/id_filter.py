"""Bloom filters over ids: which ids are surely not in a table, without a join.

A filter is a table of bitmaps. An id belongs to one of them and sets a few of its
bits, so each task builds its part of the filter before anything is shuffled, and
asking for an id takes one lookup in a broadcast table. The size is fixed: the more
ids a filter holds, the more other ids it may hold by chance, but it never misses one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bitmaps of a filter. Each takes 4 KiB, so a filter is 4 MiB at most. With five million ids it still tells 95 of 100 others apart.
BITMAPS = 1024

#: Bits of one bitmap, as Spark's bitmap functions fix it, and how many of them an id sets.
BITS, BITS_SET = 32768, 4


def _bitmap(name: str, bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(bitmaps)).cast("int")


def _bits(name: str) -> list[Column]:
    return [F.pmod(F.xxhash64(name, F.lit(k)), F.lit(BITS)) for k in range(BITS_SET)]


def id_filter(ids: DataFrame, name: str = "id", bitmaps: int = BITMAPS) -> DataFrame:
    """``bitmap, bits``: the filter that holds column ``name`` of ``ids``, repeated values or not."""
    return ids.select(_bitmap(name, bitmaps).alias("bitmap"), F.explode(F.array(*_bits(name))).alias("bit")) \
        .groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"))


def with_may_hold(rows: DataFrame, held: DataFrame, name: str = "id", bitmaps: int = BITMAPS, flag: str = "may_hold") -> DataFrame:
    """``rows`` with a column ``flag``: false if the filter ``held`` surely lacks the row's ``name``.

    ``bitmaps`` is the number that the filter was built with; it bounds what is broadcast.
    """
    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (bit % 8).cast("int")) == 1

    all_set = is_set(_bits(name)[0])
    for bit in _bits(name)[1:]:
        all_set = all_set & is_set(bit)
    bitmap = held.select(F.col("bitmap").alias("_bitmap"), F.col("bits").alias("_bits"))
    return rows.join(F.broadcast(bitmap), _bitmap(name, bitmaps) == F.col("_bitmap"), "left") \
        .withColumn(flag, F.coalesce(all_set, F.lit(False))).drop("_bitmap", "_bits")
