"""Hard negatives for training embeddings: rows of other labels that score nearly as high as a positive.

Anchors are scored against all rows in blocks: a block of anchors, of bounded bytes, is sent to
every task, which multiplies it with its own rows. Two scans serve a block:

1. The first finds each anchor's positives. A task passes on only its best few for each anchor.
2. The second finds rows of other labels inside the positives' score windows, again the best
   few of each task for each window.

These pairs are packed into keys of anchor, descending score and id, and shuffled so that each
partition arrives sorted. One walk over it opens a window at every positive and gives the
negatives that follow to all open windows, so no anchor's pairs are ever held together.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import new_folder

C = F.col

BLOCK_BYTES = 32 << 20
#: Scores that a task holds at once.
CELLS = 1 << 21
SCALE = 256
MOST = (1 << 63) - 1
PAIR = "anchor_id bigint, score bigint, vec_id bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
#: Packed key: anchor, descending score, 0 for a positive and 1 for a negative, id. Bytes sort as the numbers do.
KEY = ">QQBQ"
SIGN = 1 << 63


def mined(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, label, embedding) that ``is_anchor`` marks.

    A score is the inner product of two vectors whose components were turned into
    ``floor(256 * x)``; higher scores come first, ties by smaller vec_id. An anchor's positives are
    its first ``positives`` other rows of the same label. Each gets the first ``negatives`` rows
    of other labels that score no more than the positive and at least four fifths of that, numbered by ``rank``.

    Rows with a null vec_id, label, vector or component, or with a component that isn't finite, take no
    part. Exact repeats count once, and an anchor that repeats its vec_id counts as its smallest
    label and vector. Vectors of different length are compared over the length they share.
    Scores are held within 64 bits. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", C("label").cast("bigint").alias("label"), "embedding")
    chosen = vectors.where(is_anchor & C("vec_id").isNotNull() & C("label").isNotNull() & C("embedding").isNotNull())
    size = chosen.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = -(-size[0] * 8 * (size[1] or 0) // BLOCK_BYTES)
    path = new_folder(spark)
    spark.createDataFrame([], RESULT).write.parquet(path)
    for block in range(blocks or bool(size[0])):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))) == block)
        own = own.groupBy("vec_id").agg(F.min(F.struct(C("label").cast("bigint").alias("label"), "embedding")).alias("r"))
        anchors = [np.concatenate(part) for part in zip(*_read(own.select("vec_id", "r.*").toArrow().to_batches(), size[1]))]
        if anchors and len(anchors[0]):
            _block(rows, anchors, positives, negatives).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)


def _block(rows: DataFrame, anchors: list[np.ndarray], positives: int, negatives: int) -> DataFrame:
    spark = rows.sparkSession
    ids = anchors[0]
    everything = np.full((len(ids), 1), -MOST), np.full((len(ids), 1), MOST)
    sent = spark.sparkContext.broadcast((*anchors, *everything))
    best = Window.partitionBy("anchor_id").orderBy(C("score").desc(), "vec_id")
    near = rows.mapInArrow(_scorer(sent, positives, same_label=True), PAIR).distinct()
    near = near.withColumn("rank", F.row_number().over(best)).where(C("rank") <= positives).toArrow()  # a few rows for each anchor

    low, high = np.full((len(ids), positives), MOST), np.full((len(ids), positives), -MOST)
    order = np.argsort(ids)
    at = order[np.searchsorted(ids, near["anchor_id"].to_numpy(), sorter=order)], near["rank"].to_numpy() - 1
    high[at] = near["score"].to_numpy()
    low[at] = high[at] - high[at] // 5  # four fifths, rounded up
    sent = spark.sparkContext.broadcast((*anchors, low, high))
    far = rows.mapInArrow(_scorer(sent, negatives, same_label=False), PAIR).distinct()

    pairs = spark.createDataFrame(near).select("anchor_id", "score", "vec_id", F.lit(0).alias("far")).unionByName(far.withColumn("far", F.lit(1)))
    keys = pairs.mapInArrow(_packed, "key binary").rdd.map(lambda row: (bytes(row.key), None))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_keys = keys.repartitionAndSortWithinPartitions(parts, lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(sorted_keys.mapPartitions(lambda part: walk((struct.unpack(KEY, key) for key, _ in part), negatives)), RESULT)


def walk(pairs: Iterator[tuple[int, int, int, int]], negatives: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Rows of RESULT from unpacked keys in their order."""
    anchor, windows = None, []
    for packed_anchor, packed_score, far, packed_id in pairs:
        score, vec_id = SIGN - 1 - packed_score, packed_id - SIGN
        if packed_anchor != anchor:
            anchor, windows = packed_anchor, []
        if not far:
            windows.append([vec_id, score, 0])
            continue
        windows = [w for w in windows if w[2] < negatives and 5 * score >= 4 * w[1]]
        for window in windows:
            window[2] += 1
            yield anchor - SIGN, window[0], window[2], vec_id, window[1], score


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.empty(batch.num_rows, [("anchor", ">u8"), ("score", ">u8"), ("far", "u1"), ("id", ">u8")])
        unsigned = lambda c: batch[c].to_numpy().view(np.uint64) ^ np.uint64(SIGN)
        keys["anchor"], keys["score"], keys["far"], keys["id"] = unsigned("anchor_id"), ~unsigned("score"), batch["far"].to_numpy(), unsigned("vec_id")
        yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in keys], pa.binary())], ["key"])


def _read(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, whole components) of the usable rows, a bounded number at a time; short vectors end in zeros."""
    for batch in batches:
        step = max(1, CELLS // max(width, 1))
        for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
            part = part.filter(pc.and_(pc.and_(part["vec_id"].is_valid(), part["label"].is_valid()), part["embedding"].is_valid()))
            lists = part["embedding"]
            sizes = lists.value_lengths().to_numpy()
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
            row = np.repeat(np.arange(len(sizes)), sizes)
            column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            broken = np.bincount(row[~np.isfinite(values)], minlength=len(sizes)) > 0
            inside = (column < width) & ~broken[row]
            matrix = np.zeros((len(sizes), width))
            matrix[row[inside], column[inside]] = np.floor(SCALE * values[inside])
            yield part["vec_id"].to_numpy()[~broken], part["label"].to_numpy()[~broken], matrix[~broken]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``, which hold whole numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([int(x) for x in m.ravel()], object).reshape(m.shape)
    return np.clip(whole(a) @ whole(b).T, -MOST, MOST).astype(np.int64)


def _leading(pairs: list[np.ndarray], low: np.ndarray, high: np.ndarray, most: int) -> list[np.ndarray]:
    """The pairs (anchor, score, id) that are among the first ``most`` of a score window of their anchor."""
    order = np.lexsort((pairs[2], -pairs[1], pairs[0]))
    anchor, score, vec_id = (p[order] for p in pairs)
    again = np.r_[False, (anchor[1:] == anchor[:-1]) & (score[1:] == score[:-1]) & (vec_id[1:] == vec_id[:-1])][: len(anchor)]
    anchor, score, vec_id = anchor[~again], score[~again], vec_id[~again]
    first = np.searchsorted(anchor, anchor)
    keep = np.zeros(len(anchor), bool)
    for lo, hi in zip(low.T, high.T):
        inside = (score >= lo[anchor]) & (score <= hi[anchor])
        before = np.r_[0, np.cumsum(inside)]
        keep |= inside & (before[:-1] - before[first] < most)
    return [anchor[keep], score[keep], vec_id[keep]]


def _scorer(sent: Broadcast, most: int, same_label: bool):
    """Pairs of the anchors sent with a task's rows that may be among the first ``most`` of a window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, matrix, low, high = sent.value
        least, top = low.min(1), high.max(1)
        found = [np.zeros(0, np.int64)] * 3
        for vec_id, label, rows in _read(batches, matrix.shape[1]):
            if not len(vec_id):
                continue
            parts, step = [found], max(1, CELLS // len(vec_id))
            for i in range(0, len(ids), step):
                own = slice(i, i + step)
                score = products(matrix[own], rows)
                fits = (score >= least[own, None]) & (score <= top[own, None])
                fits &= ((labels[own, None] == label) == same_label) & (ids[own, None] != vec_id)
                anchor, row = np.nonzero(fits)
                parts.append(_leading([anchor + i, score[anchor, row], vec_id[row]], low, high, most))
            found = _leading([np.concatenate(p) for p in zip(*parts)], low, high, most)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[found[0]], found[1], found[2])], ["anchor_id", "score", "vec_id"])

    return run
