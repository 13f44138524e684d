"""Tables that grow by batches: each delivery or micro-batch has its own folder.

A batch costs what its own rows cost, however large the table is. Applying a batch again
replaces its folder, so a write that stopped half-way is mended by its repetition. Where later
batches correct earlier rows, readers take the latest row of each key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.operators import storage


def write_batches(rows: DataFrame, target: str, batch: str, gathered: bool = False) -> None:
    """Store the rows of each value of column ``batch`` as one folder of ``target``, in place of what it held.

    Rows of a batch are brought together first, unless they are ``gathered`` already.
    """
    (
        (rows if gathered else rows.hint("rebalance", batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch)
        .parquet(target)
    )


def read_batches(spark: SparkSession, target: str, schema: StructType, batch: Sequence[str] = ()) -> DataFrame:
    """All rows stored at ``target``, none if nothing was written yet; ``batch`` adds a batch column, as name and type."""
    declared = StructType(list(schema.fields))
    if batch:
        declared = declared.add(*batch)
    if not storage.exists(spark, target):
        return spark.createDataFrame([], declared)
    return spark.read.schema(declared).parquet(target).select(*declared.names)
