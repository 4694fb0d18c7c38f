"""A snapshot of the keyed store that takes new puts without being rewritten.

Keys are dealt to a fixed number of buckets. A batch of puts writes new versions of
the buckets it touches and then commits by adding one small file, which names the
current folder of every bucket. Readers follow the newest such file, so they see
whole batches only.

Superseded folders are deleted by :meth:`SnapshotStore.clean`, unless a reader
still uses them::

    with store.reader() as rows:       # DataFrame; its files stay until the block ends
        rows.write.parquet(target)

Only folders made by the running process are ever deleted. Those that an earlier
process left behind are listed by :meth:`SnapshotStore.leftovers`.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.operators import store as st
from newsflow.sources import fs

#: Hours after which a reader that never ended its block no longer keeps files.
READER_HOURS = 24

PUT_ORDER = T.StructType([T.StructField("version", T.LongType()), T.StructField("put_seq", T.LongType())])
SCHEMA = T.StructType(
    [T.StructField("row_key", T.BinaryType())]
    + [f for c in st.STORE_CELLS for f in (T.StructField(c, T.BinaryType()), T.StructField(f"{c}_ord", PUT_ORDER))]
    + [T.StructField("last_version", T.LongType()), T.StructField("puts", T.LongType())]
)
COLUMNS = ["row_key", *st.STORE_CELLS, "last_version", "puts"]


class SnapshotStore:
    """The snapshot under ``path``. ``buckets`` counts when the first batch is merged and stays as it is from then on.

    A bucket is merged by one task, so there should be enough of them to hold some
    hundred megabytes each. One writer at a time may merge batches.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.data, self.commits, self.readers = (os.path.join(path, n) for n in ("data", "commits", "readers"))

    def _commits(self) -> list[str]:
        return sorted(n for n in fs.child_files(self.spark, self.commits) if n.endswith(".json"))

    def _newest(self) -> tuple[str | None, dict]:
        names = self._commits()
        if not names:
            return None, {"batch_id": -1, "buckets": self.buckets, "folders": {}}
        return names[-1], json.loads(fs.read_bytes(self.spark, os.path.join(self.commits, names[-1])))

    def merge(self, puts: DataFrame, batch_id: int) -> None:
        """Merge a batch of puts and commit it. A batch that is committed already is left out, so it may be tried again.

        Each cell keeps the value of its greatest ``(version, put_seq)``, in whatever
        order puts arrive. Only buckets with keys in ``puts`` are read and written.
        """
        _, now = self._newest()
        if batch_id <= now["batch_id"]:
            return
        bucket = F.pmod(F.xxhash64("row_key"), F.lit(now["buckets"])).cast("int")
        touched = [r.b for r in puts.select(bucket.alias("b")).distinct().collect()]
        rows = st.snapshot_with_order(puts)
        old = [now["folders"][str(b)] for b in touched if str(b) in now["folders"]]
        if old:
            rows = rows.unionByName(self._rows(old))
        folder = f"batch={batch_id}-{uuid.uuid4().hex[:12]}"
        merged = st.merge_snapshots(rows.withColumn("bucket", bucket).repartition("bucket"), "bucket")
        for b in touched:
            fs.made(os.path.join(self.data, folder, f"bucket={b}"))
        merged.write.partitionBy("bucket").parquet(os.path.join(self.data, folder))
        now["folders"] |= {str(b): f"{folder}/bucket={b}" for b in touched}
        name = os.path.join(self.commits, f"{batch_id:020d}.json")
        fs.write_once(self.spark, name, json.dumps({**now, "batch_id": batch_id}).encode())

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*[os.path.join(self.data, f) for f in folders])

    def read(self) -> DataFrame:
        """The newest committed snapshot, for a read that ends before the next :meth:`clean`."""
        return self._rows(list(self._newest()[1]["folders"].values())).select(*COLUMNS)

    @contextmanager
    def reader(self) -> Iterator[DataFrame]:
        """The newest committed snapshot; its files are kept until the block ends."""
        while True:
            name, now = self._newest()
            lease = os.path.join(self.readers, f"{int(time.time())}-{uuid.uuid4().hex[:12]}.json")
            fs.write_once(self.spark, lease, json.dumps(list(now["folders"].values())).encode())
            # Cleaning deletes old commits before it looks for readers: while the commit is there, it will find this one.
            if name is None or fs.exists(self.spark, os.path.join(self.commits, name)):
                break
            fs.remove_made(self.spark, lease)
        try:
            yield self._rows(list(now["folders"].values())).select(*COLUMNS)
        finally:
            fs.remove_made(self.spark, lease)

    def _superseded(self) -> list[str]:
        """Bucket folders that neither the newest commit nor a reader uses. Batches that are still being written don't count."""
        _, now = self._newest()
        used = set(now["folders"].values())
        for name in fs.child_files(self.spark, self.readers):
            if name.endswith(".json") and int(name.split("-")[0]) > time.time() - READER_HOURS * 3600:
                used |= set(json.loads(fs.read_bytes(self.spark, os.path.join(self.readers, name))))
        old = []
        for batch in fs.child_folders(self.spark, self.data):
            if int(batch.removeprefix("batch=").split("-")[0]) <= now["batch_id"]:
                old += [f"{batch}/{b}" for b in fs.child_folders(self.spark, os.path.join(self.data, batch)) if f"{batch}/{b}" not in used]
        return old

    def clean(self) -> int:
        """Delete superseded versions that this process made; gives their number."""
        for name in self._commits()[:-1]:
            fs.remove_made(self.spark, os.path.join(self.commits, name))
        return sum(fs.remove_made(self.spark, os.path.join(self.data, f)) for f in self._superseded())

    def leftovers(self) -> list[str]:
        """Superseded folders still in storage, such as those of processes that ended before they cleaned up."""
        return [os.path.join(self.data, f) for f in self._superseded()]

    def versions_kept(self) -> DataFrame:
        """``row_key, versions_kept``: how many versions of each row lie in storage, current ones included."""
        folders = [f"{batch}/{b}" for batch in fs.child_folders(self.spark, self.data)
                   for b in fs.child_folders(self.spark, os.path.join(self.data, batch)) if b.startswith("bucket=")]
        return self._rows(folders).groupBy("row_key").agg(F.count(F.lit(1)).alias("versions_kept"))
