"""Session helpers: shared storage locations and lineage cutting."""

from __future__ import annotations

import atexit
import hashlib
import os
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Intermediate tables written by this process: the frame that reads each, and all folders.
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_folders: dict[str, SparkSession] = {}


def warehouse_root(spark: SparkSession) -> str:
    """The warehouse folder the session is configured with (shared storage on a cluster)."""
    return _shared(spark, spark.conf.get("spark.sql.warehouse.dir"), "spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``; only when that is unset do we
    fall back to a folder inside the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or _join(warehouse_root(spark), "_checkpoints"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Used where an iterative plan would otherwise grow without bound, or where several
    later steps read a costly result. Reading the written files starts a fresh plan: no
    lineage, and none of the derived constraints a checkpointed plan keeps, which in a
    loop that meets its previous result twice per round would double every round. A lost
    executor recomputes from these files. ``discard`` removes them; what is left goes
    when the process ends.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _stored[table] = path
    return table


def new_folder(spark: SparkSession) -> str:
    """A path for a new intermediate folder in shared storage, removed when the process ends."""
    if not _folders:
        atexit.register(_remove_all)
    path = _join(checkpoint_root(spark), f"tables/{uuid.uuid4().hex}")
    _folders[path] = spark
    return path


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables made by ``cut_lineage`` that nothing reads any more."""
    for table in tables:
        path = _stored.pop(table, None)
        if path:
            _remove(path)


def input_tag(source_dir: str) -> str:
    """A short stable name for an input folder, used to keep outputs of different inputs apart."""
    base = os.path.basename(os.path.normpath(source_dir)) or "input"
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:8]
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    return f"{safe}_{digest}"


def _remove(path: str) -> None:
    spark = _folders.pop(path)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _remove_all() -> None:
    """Remove every folder left, unless the session that made it has been stopped."""
    for path, spark in list(_folders.items()):
        if spark.sparkContext._jsc is not None:
            _remove(path)


def _shared(spark: SparkSession, path: str, setting: str) -> str:
    """``path``, refused where executors on other machines could not see it.

    A folder that Spark chose itself lies in the local working folder of the driver.
    """
    master = spark.sparkContext.master
    if not master.startswith("local") and path.startswith("file:") and not spark.sparkContext.getConf().contains(setting):
        raise ValueError(f"set {setting} to a folder that the driver and all executors share")
    return path


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name
