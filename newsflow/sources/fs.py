"""Listing and writing folders through Hadoop's FileSystem API.

Paths may be local folders or any URI the cluster's Hadoop configuration
knows (``hdfs://``, ``s3a://``, ``abfss://``...), so the jobs never call the
driver's local ``os`` functions on a shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Files and folders that this process made and may delete again.
_MADE: set[str] = set()


def _fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def child_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents where they are missing."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` as the file ``path``, replacing it."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, p = _fs_and_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(source))
    finally:
        source.close()


def write_once(spark: SparkSession, path: str, data: bytes) -> None:
    """Write the new file ``path``, which appears whole or not at all."""
    fs, p = _fs_and_path(spark, path)
    part = path + ".part"
    write_bytes(spark, part, data)
    made(path)
    if not fs.rename(_fs_and_path(spark, part)[1], p):
        raise FileExistsError(path)


def made(path: str) -> None:
    """Note that this process makes ``path``, so that :func:`remove_made` may delete it."""
    _MADE.add(path)


def remove_made(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder that this process made; anything else stays. Tells whether it was deleted."""
    if path not in _MADE:
        return False
    _MADE.discard(path)
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, True))
