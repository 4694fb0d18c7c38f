"""Spark session settings and shared scratch locations.

Jobs read the shared folder a cluster names in ``spark.checkpoint.dir`` and
put stream checkpoints, side tables and written snapshots under it. Only when
that setting is unset (a local run or a test) does :func:`work_root` create a
private folder and record it on the session.
"""

from __future__ import annotations

import io
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "newsflow") -> SparkSession:
    """A local session with the settings every job of this library expects."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


SHIPPED_CONF = "spark.newsflow.shipped"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on (UTC times) and ship the package to the workers."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``newsflow`` importable in every Python worker, once per application.

    Python UDFs, ``mapInPandas`` and Python data sources import this package
    inside tasks. The package is zipped into the work folder and added with
    ``addPyFile`` (what ``--py-files`` does at submit time), unless a previous
    call in this application already did.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.getLocalProperty(SHIPPED_CONF) == "1" or spark.conf.get(SHIPPED_CONF, "0") == "1":
        return
    from newsflow.sources import fs

    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    # Written through Hadoop's FileSystem API, so the shared folder may be any cluster URI.
    target = os.path.join(work_root(spark), f"newsflow-{uuid.uuid4().hex[:8]}.zip")
    fs.write_bytes(spark, target, buf.getvalue())
    sc.addPyFile(target)
    spark.conf.set(SHIPPED_CONF, "1")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is ``spark.checkpoint.dir``. Where it is unset, a local session gets a
    private folder, recorded on the session. On a cluster that is an error, as
    each machine would write to its own disk.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"{CHECKPOINT_CONF} is unset; on a cluster it has to name a folder that all machines share")
        root = tempfile.mkdtemp(prefix="newsflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
