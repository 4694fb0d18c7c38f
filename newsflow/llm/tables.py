"""Written intermediate tables, and texts handed to Python in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.session import new_work_dir, prepare

#: Bytes of rows that Spark hands to a Python task at once.
BATCH_BYTES = 8 << 20

#: Lets Spark delete a job's shuffle files as soon as the job ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Bytes of text that a task turns into Python objects or NumPy arrays at once.
SLICE_BYTES = 2 << 20


def ready(spark: SparkSession) -> SparkSession:
    """Set the session up for the operators of this package: long texts reach Python in batches of bounded size."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return prepare(spark)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Later steps then read files that every executor can see, so a lost
    executor costs a re-read and not the steps before, and the shuffle files
    behind ``df`` are no longer needed. The folder stays, as
    the returned DataFrame reads it lazily; it lies under
    ``spark.checkpoint.dir`` and goes when that folder is cleaned.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes, in order; a longer text is a slice of its own. Nulls become ''."""
    if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type):
        texts = texts.fill_null("")
    else:
        texts = pc.cast(texts, pa.string()).fill_null("")
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def with_other_columns(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``change`` makes of ``docs``, with the same columns.

    All but ``doc_id`` and ``text`` travel in one struct, so that whatever they are
    called, they can't clash with the columns that ``change`` adds for its own use.
    """
    own = ("doc_id", "text")
    others = [c for c in docs.columns if c not in own]
    packed = F.struct(*[F.col(f"`{c}`") for c in others]).alias("others")
    changed = change(docs.select(*own, *([packed] if others else [])))
    return changed.select(*[F.col(c) if c in own else F.col("others").getField(c).alias(c) for c in docs.columns])
