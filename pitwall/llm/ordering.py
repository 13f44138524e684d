"""Running totals over a whole table in a given order."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import cut_lineage


def running_totals(df: DataFrame, order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """``df`` with ``<v>_before`` for each value: the sum of v over all rows that come earlier.

    Rows are dealt out by ranges of ``order``, so no key, however frequent, lands in one
    task: rows that tie are told apart by their place in the input. Each partition sums its
    own rows, and partitions then add the totals of those before them. Values are not null.
    """
    tied = df.withColumns({f"_order{i}": c for i, c in enumerate(order)} | {"_tie": F.monotonically_increasing_id()})
    keys = [*(f"_order{i}" for i in range(len(order))), "_tie"]
    dealt = tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys).withColumn("_part", F.spark_partition_id())
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema), *(f"{v}_before bigint" for v in values)])
    local = cut_lineage(dealt.mapInArrow(_summed(values), schema))
    totals = local.groupBy("_part").agg(*(F.sum(v).alias(f"_{v}") for v in values)).collect()
    before, rows = [0] * len(values), []
    for part, *sums in sorted(totals):  # one row for each partition
        rows.append((part, *before))
        before = [a + b for a, b in zip(before, sums)]
    offsets = df.sparkSession.createDataFrame(rows, ", ".join(["_part int", *(f"_{v} bigint" for v in values)]))
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.withColumns({f"{v}_before": F.col(f"{v}_before") + F.col(f"_{v}") for v in values}).drop(
        "_part", *(f"_{v}" for v in values)
    )


def _summed(values: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = dict.fromkeys(values, 0)
        for batch in batches:
            columns = []
            for v in values:
                own = batch[v].to_numpy()
                sums = np.cumsum(own) + before[v]
                columns.append(pa.array(sums - own, pa.int64()))
                before[v] = int(sums[-1]) if len(sums) else before[v]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *(f"{v}_before" for v in values)])

    return run
