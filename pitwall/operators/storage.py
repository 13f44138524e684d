"""Small file-system questions asked through the session's Hadoop file system.

These only list metadata (existence, sizes, modification times); all data moves
through Spark readers and writers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (its _SUCCESS marker exists)."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of every file under ``path`` (name, size, modification time).

    It changes whenever a file is added, removed or rewritten, and costs one listing.
    """
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return "missing"
    entries = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()
