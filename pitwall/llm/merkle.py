"""Merkle manifest of a table: one root digest for all rows, and a witness for each row.

Rows are the leaves of one tree for each source; the roots of these trees are the leaves of
the last tree. Every ``FANOUT`` consecutive nodes become one parent, the SHA-256 of their
digests as hex text.

Trees grow by appending. A new node opens a subtree with an empty witness, and when its
siblings are complete, every leaf below gets them added to its witness. Tasks do so for
aligned blocks of ``FANOUT ** HEIGHT`` leaves side by side; the roots of blocks are then
appended in the same way, until each tree has one root. So no task holds more than a block,
however large a source is.

A witness is a series of steps from the leaf up: a byte for the node's place among its
siblings, a byte for their number, and their digests in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.ordering import running_totals
from pitwall.session import cut_lineage

C = F.col

FANOUT = 3
HEIGHT = 7
#: Rows of a source that look up the source's first row under one join key.
STRETCH = 1 << 20


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row, as hex text: each value with its length in bytes before it, ``-`` for null.

    Lengths keep values apart, so no two different rows are hashed from the same bytes.
    """
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def manifest(leaves: DataFrame) -> DataFrame:
    """Every row of ``leaves`` (source, doc_id, leaf, any others) with ``witness``, ``subroot`` and ``root``.

    ``leaf`` is the row's digest as hex text. A source's leaves are ordered by doc_id, null
    first, then by digest, so the order of the input doesn't matter; rows that repeat are
    leaves of their own. Null is a source like any other and comes first. A tree of one leaf
    has that leaf as its root. An empty table gives an empty manifest. Columns of ``leaves`` that
    have the name of a new one are replaced.
    """
    others = [C(f"`{c}`") for c in leaves.columns if c not in ("witness", "subroot", "root")]
    leaves = cut_lineage(leaves.select("source", "doc_id", "leaf", F.struct(*others).alias("row"), F.lit(1).cast("bigint").alias("rows")))
    ordered = running_totals(leaves, [C("source"), C("doc_id"), C("leaf")], ["rows"])
    # The first row of a source names its tree; a frequent source looks it up under many keys.
    span = ordered.groupBy("source").agg(F.min("rows_before").alias("tree"), F.max("rows_before").alias("last"))
    stretch = lambda c: F.floor(C(c) / STRETCH)
    trees = span.select(C("source").alias("_source"), "tree", F.explode(F.sequence(stretch("tree"), stretch("last"))).alias("_stretch"))
    placed = ordered.join(trees, C("source").eqNullSafe(C("_source")) & (stretch("rows_before") == C("_stretch")))
    nodes = placed.select("tree", (C("rows_before") - C("tree")).alias("place"), F.unhex("leaf").alias("node"), "row")
    return _climbed(nodes, _joined_trees).select("row.*", "witness", "subroot", "root")


def _climbed(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``nodes`` (tree, place, node, any others) with witness, subroot and root.

    ``finish`` extends the roots of trees, given as (tree, place, node), in the same way.
    """
    size = FANOUT**HEIGHT
    blocked = nodes.withColumn("block", F.floor(C("place") / size).cast("bigint"))
    dealt = blocked.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema), "witness binary", "top binary"])
    grown = cut_lineage(dealt.mapInArrow(_appended, schema))
    tops = grown.groupBy("tree", "block").agg(F.first("top").alias("node")).withColumnRenamed("block", "place")
    if not tops.where("place > 0").isEmpty():
        above = _climbed(tops, finish)
    elif finish:
        above = finish(tops)
    else:
        return grown.withColumn("subroot", C("top")).withColumnRenamed("top", "root").drop("block")
    above = above.select("tree", C("place").alias("block"), C("witness").alias("_above"), "subroot", "root")
    joined = grown.join(above, ["tree", "block"])
    return joined.withColumn("witness", F.concat("witness", "_above")).drop("block", "top", "_above")


def _joined_trees(roots: DataFrame) -> DataFrame:
    """The roots of all trees, in order, as leaves of one more tree."""
    ordered = running_totals(roots.withColumn("rows", F.lit(1).cast("bigint")), [C("tree")], ["rows"])
    leaves = ordered.select(F.lit(0).cast("bigint").alias("tree"), C("rows_before").alias("place"), "node", C("tree").alias("own"))
    return _climbed(leaves).select(C("own").alias("tree"), F.lit(0).cast("bigint").alias("place"), "witness", C("node").alias("subroot"), "root")


def parent(children: Sequence[bytes]) -> bytes:
    return hashlib.sha256(b"".join(children).hex().encode()).digest()


class GrowingTree:
    """A tree that grows leaf by leaf, with the witnesses of all its leaves so far."""

    def __init__(self):
        self.steps: list[list[bytes]] = []
        # For each height the subtrees that wait for siblings: digest, first leaf, end leaf.
        self.open: list[list[tuple[bytes, int, int]]] = [[]]

    def append(self, leaf: bytes) -> None:
        first = len(self.steps)
        self.steps.append([])
        self.open[0].append((leaf, first, first + 1))
        height = 0
        while len(self.open[height]) == FANOUT:
            self._complete(height)
            height += 1

    def _complete(self, height: int) -> None:
        """Turn the waiting siblings into one subtree, and add each one's siblings to the witnesses below it."""
        siblings, self.open[height] = self.open[height], []
        digests = [digest for digest, _, _ in siblings]
        for place, (_, first, end) in enumerate(siblings):
            step = bytes([place, len(digests) - 1]) + b"".join(digests[:place] + digests[place + 1 :])
            for leaf in range(first, end):
                self.steps[leaf].append(step)
        if height + 1 == len(self.open):
            self.open.append([])
        self.open[height + 1].append((parent(digests), siblings[0][1], siblings[-1][2]))

    def close(self, height: int | None) -> bytes:
        """The root, ``height`` levels up; None: where one node is left."""
        if height is None:
            height = 0
            while FANOUT**height < len(self.steps):
                height += 1
        for level in range(height):
            if self.open[level]:
                self._complete(level)
        return self.open[height][0][0]


def _appended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by tree, block and place, with their witnesses inside the block and the block's root."""
    rest = None
    for batch in batches:
        whole = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
        keys = np.stack([whole[c].to_numpy() for c in ("tree", "block")])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        if len(edges):  # the last block may go on in the next batch
            yield from _with_witnesses(whole.slice(0, edges[-1]), edges)
        rest = whole.slice(edges[-1] if len(edges) else 0)
    if rest is not None and rest.num_rows:
        yield from _with_witnesses(rest, np.array([rest.num_rows]))


def _with_witnesses(rows: pa.Table, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
    nodes, blocks = rows["node"].to_pylist(), rows["block"].to_pylist()
    witnesses, tops, start = [], [], 0
    for end in ends.tolist():
        tree = GrowingTree()
        for node in nodes[start:end]:
            tree.append(node)
        # A later block has full ones before it, so it must reach their height; a first one is full or all there is.
        top = tree.close(HEIGHT if blocks[start] else None)
        witnesses += [b"".join(steps) for steps in tree.steps]
        tops += [top] * (end - start)
        start = end
    found = rows.append_column("witness", pa.array(witnesses, pa.binary())).append_column("top", pa.array(tops, pa.binary()))
    yield from found.combine_chunks().to_batches()


def folded(leaf: bytes, witness: bytes) -> bytes:
    """The root that a leaf's digest leads to along its witness."""
    at = 0
    while at < len(witness):
        place, count = witness[at], witness[at + 1]
        siblings = witness[at + 2 : at + 2 + 32 * count]
        leaf = parent([siblings[: 32 * place], leaf, siblings[32 * place :]])
        at += 2 + 32 * count
    return leaf


def siblings_digest(witness: bytes) -> bytes:
    """One digest for all siblings of a witness, from the leaf up and left to right."""
    at, found = 0, []
    while at < len(witness):
        end = at + 2 + 32 * witness[at + 1]
        found.append(witness[at + 2 : end])
        at = end
    return parent(found)


def verified(rows: DataFrame, leaf: str = "leaf") -> DataFrame:
    """``rows`` of a manifest with ``proof`` and ``folded_root``.

    ``folded_root`` is the root that the digest in column ``leaf`` (hex text) leads to along the row's
    witness: it equals ``root`` if and only if the digest is the one the manifest was built from.
    ``proof`` is one digest of all siblings on the way.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            witnesses = batch["witness"].to_pylist()
            roots = [folded(bytes.fromhex(d), w) for d, w in zip(batch[leaf].to_pylist(), witnesses)]
            columns = [pa.array(c, pa.binary()) for c in ([siblings_digest(w) for w in witnesses], roots)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "proof", "folded_root"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "proof binary", "folded_root binary"])
    return rows.mapInArrow(run, schema)
