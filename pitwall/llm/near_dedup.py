"""Near-duplicate texts by SetSketch registers.

A text's set holds its distinct shingles (runs of words, A-Z read as a-z). Its sketch has
registers of exponentially spaced truncated minima: register i is
``floor(1 - log_b(min over the set of an exponential hash_i))``. Sketches merge by taking
the larger register, and equal registers show overlap.

1. Equal sets become one node, so copies are never compared with each other.
2. Nodes with equal values in a band of registers share a bucket. With 40 bands of 6
   registers, a pair at a similarity of 0.8 shares none with a probability of 5 in a million.
3. Each bucket compares its members with one pivot, the member that shares most buckets
   with others: the centre of a family of edited copies. Registers estimate the
   similarity by likelihood; pairs that can't reach the bound are dropped, and the others
   are compared by their full sets.
4. Buckets whose members are still in several components compare across components. A
   member can only have a link if enough of its shingles occur in some other text. Of those,
   only members that changed the centre of their family in the same way are compared, so pairs
   don't grow with the square of a family of edited copies.

Steps 3 and 4 lose no link between components, so components are those of all links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.words import IDENTITY, WordHasher, Words, grams, identity, mix
from pitwall.operators.graph import connected_components
from pitwall.session import cut_lineage, discard

C = F.col

BANDS, ROWS = 40, 6
BASE, RATE = 1.001, 20.0
#: A pair is dropped if the bound is less likely than the best estimate by a factor of e to this power;
#: of pairs at the bound, fewer than one in a million are.
CLEAR_MISS = 14.0


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Texts link when their sets share at least ``percent`` of their union. ``component_id``
    is the smallest doc_id that links lead to, the row's own included; ``kept`` marks the
    rows that carry it. A text with fewer words than a shingle is one shingle; null, empty
    and blank texts have none and link with nothing. Rows that repeat a doc_id are all
    kept or all dropped. A row without doc_id is never kept and takes its component from the rows
    it links with, null if none has a doc_id. Other columns are ignored.
    """
    found = families(docs, shingle_words, percent)
    return found.select("doc_id", C("n").alias("n_shingles"), "component_id").withColumn(
        "kept", F.coalesce(C("doc_id") == C("component_id"), F.lit(False))
    )


def one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row for each family of near duplicates: that of the smallest doc_id.

    All columns stay. Rows whose texts have no words are families of their own, but rows
    that repeat both doc_id and text are always one.
    """
    found = families(docs, shingle_words, percent)
    own = F.struct(C("doc_id").isNull().alias("last"), "doc_id", "text_key")
    first = found.where("family is not null").groupBy("family").agg(F.min(own).alias("own")).select("own.doc_id", "own.text_key")
    wordless = found.where("family is null").select("doc_id", "text_key")
    stay = first.unionByName(wordless).select(*identity(C("text_key")))
    keyed = docs.select(F.struct("*").alias("whole"), *identity(F.xxhash64("text")))
    return keyed.join(stay, IDENTITY, "left_semi").dropDuplicates(IDENTITY).select("whole.*")


def families(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, text_key, n, family, component_id); ``family`` is null for texts without words."""
    texts = docs.select(
        C("doc_id").cast("bigint").alias("doc_id"), C("text"), F.xxhash64("text").alias("text_key")
    )
    sketches = cut_lineage(
        texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            _sketcher(shingle_words),
            "doc_id bigint, row bigint, text_key bigint, n bigint, key1 bigint, key2 bigint, bands array<bigint>, registers binary",
        )
    )
    nodes = cut_lineage(
        sketches.where("n > 0").groupBy("key1", "key2").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_doc"))
    )
    firsts = sketches.join(nodes.select(C("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node")
    members = _members(firsts)
    involved = cut_lineage(firsts.join(members.select("node").distinct(), "node", "left_semi").drop("bands"))
    sets = cut_lineage(_sets(texts, involved, shingle_words))

    pivots = members.groupBy("bucket").agg(F.max_by("node", F.struct("shared", "node")).alias("pivot"))
    pairs = members.join(pivots, "bucket").select(C("node").alias("a"), C("pivot").alias("b"))
    links = cut_lineage(_confirmed(pairs, involved, sets, percent))
    linked = cut_lineage(connected_components(members.select("node"), links.toDF("src", "dst")))

    across = cut_lineage(_confirmed(_across(members, linked, sets, percent), involved, sets, percent))
    if not across.isEmpty():
        linked = connected_components(members.select("node"), links.unionByName(across).toDF("src", "dst"))
    labelled = nodes.join(linked, "node", "left").withColumn("family", F.coalesce("component", "node"))
    smallest = labelled.groupBy("family").agg(F.min("first_doc").alias("component_id"))
    found = cut_lineage(labelled.join(smallest, "family").select("key1", "key2", "family", "component_id"))
    discard(members, involved, sets, links, across, nodes)
    component = F.when(C("n") == 0, C("doc_id")).otherwise(C("component_id")).alias("component_id")
    return sketches.join(found, ["key1", "key2"], "left").select(
        "doc_id", "text_key", "n", F.when(C("n") > 0, C("family")).alias("family"), component
    )


def _members(firsts: DataFrame) -> DataFrame:
    """(bucket, node, n, shared) for buckets of two nodes or more; shared: neighbours over all bands."""
    each = firsts.select("node", "n", F.explode("bands").alias("bucket"))
    crowds = each.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    found = cut_lineage(each.join(crowds, "bucket"))
    shared = found.groupBy("node").agg(F.sum("size").alias("shared"))
    members = cut_lineage(found.join(shared, "node").drop("size"))
    discard(found)
    return members


def _sets(texts: DataFrame, involved: DataFrame, shingle_words: int) -> DataFrame:
    """(node, n, shingles) of the given nodes, read from the first row that has each set."""
    keys = [F.coalesce("doc_id", F.lit(-1)).alias("doc_key"), C("text_key")]
    wanted = involved.select(*keys, "node")
    return (
        texts.select(*keys, "text")
        .join(wanted, ["doc_key", "text_key"])
        .dropDuplicates(["doc_key", "text_key"])
        .select("node", "text")
        .mapInArrow(_shingler(shingle_words), "node bigint, n bigint, shingles array<bigint>")
    )


def _across(members: DataFrame, linked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes in different components that may link: all that do, if they share a bucket.

    Each bucket with several components takes the centre of its main component as pivot, and its
    members are told apart by their changes, the shingles that only they or only the pivot have.
    Sets of n_a and n_b members link if they differ in at most (n_a + n_b) * (100 - percent) / (100 + percent).
    Two that do so without a change in common both link with the pivot. Others have changes in common, of which
    the rarest leaves enough that are as frequent or more so.
    """
    placed = members.join(linked, "node")
    centre = F.struct("shared", "node")
    by_bucket = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max_by("component", centre).alias("main")
    )
    centres = placed.groupBy(C("component").alias("main")).agg(F.max_by("node", centre).alias("pivot"))
    split = by_bucket.where("low < high").join(centres, "main").select("bucket", "main", "pivot")
    open_ = cut_lineage(placed.join(split, "bucket").select("main", "pivot", "node", "n", "component").distinct())
    items = sets.join(open_.select("node").distinct(), "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    common = items.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1").select("shingle")
    held = items.join(common, "shingle", "left_semi").groupBy("node").agg(F.count("*").alias("held"))
    able = open_.join(held, "node").where(C("held") * 100 >= C("n") * percent).drop("held")

    bases = sets.select(C("node").alias("pivot"), C("n").alias("n_pivot"), C("shingles").alias("base"))
    changed = F.concat(F.array_except("shingles", "base"), F.array_except("base", "shingles"))
    compared = able.join(sets.select("node", "shingles"), "node").join(bases, "pivot").withColumn("changed", changed)
    compared = cut_lineage(compared.drop("shingles", "base").withColumn("changes", F.size("changed")))
    few = lambda changes, n: changes * (100 + percent) <= n * (100 - percent)
    with_pivot = compared.where((C("component") != C("main")) & few(C("changes"), C("n") + C("n_pivot")))

    each = compared.select("pivot", "node", "n", "component", "changes", F.explode("changed").alias("shingle"))
    holders = each.groupBy("pivot", "shingle").agg(
        F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    spread = holders.where("low < high").select("pivot", "shingle", "holders")
    # How many changes two nodes can have in common if this is the rarest of them.
    most = F.row_number().over(Window.partitionBy("pivot", "node").orderBy(C("holders").desc(), "shingle"))
    ranked = each.join(spread, ["pivot", "shingle"]).withColumn("most", most).drop("holders")
    ranked = cut_lineage(ranked.where((C("changes") - C("most")) * percent <= C("n") * (100 - percent)))
    other = ranked.select("pivot", "shingle", *(C(c).alias(f"{c}_b") for c in ("node", "n", "component", "changes", "most")))
    apart = C("changes") + C("changes_b") - 2 * F.least("most", "most_b")
    alike = ranked.join(other, ["pivot", "shingle"]).where(
        (C("node") < C("node_b")) & (C("component") != C("component_b")) & few(apart, C("n") + C("n_b"))
    )
    return with_pivot.select(C("node").alias("a"), C("pivot").alias("b")).unionByName(alike.select(C("node").alias("a"), C("node_b").alias("b")))


def _confirmed(pairs: DataFrame, involved: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) whose full sets are similar enough."""
    pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sketch = lambda s: involved.select(C("node").alias(s), C("n").alias(f"n_{s}"), C("registers").alias(f"registers_{s}"))
    likely = (
        pairs.join(sketch("a"), "a")
        .join(sketch("b"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .mapInArrow(_estimator(percent / 100), "a bigint, b bigint")
    )
    full = lambda s: sets.select(C("node").alias(s), C("n").alias(f"n_{s}"), C("shingles").alias(f"set_{s}"))
    both = likely.join(full("a"), "a").join(full("b"), "b")
    both = both.withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
    return both.where(C("common") * 100 >= (C("n_a") + C("n_b") - C("common")) * percent).select("a", "b")


def shingle_values(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``grams``, but a text of 1 to n - 1 words has one value for its whole sequence."""
    values, starts, counts = grams(words, n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if not len(short):
        return values, starts, counts
    all_counts = counts.copy()
    all_counts[short] = 1
    all_starts = np.cumsum(all_counts) - all_counts
    out = np.empty(all_counts.sum(), np.uint64)
    out[np.repeat(all_starts - starts, counts) + np.arange(len(values))] = values
    for i in short:
        own = words.hashes[words.starts[i] : words.starts[i] + words.counts[i]]
        out[all_starts[i]] = mix(np.array([hash(tuple(own.tolist())) & (2**64 - 1)], np.uint64))[0]
    return out, all_starts, all_counts


def _sketcher(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        weights = mix(np.arange(1001, 1001 + ROWS, dtype=np.uint64)) | np.uint64(1)
        band_no = mix(np.arange(2001, 2001 + BANDS, dtype=np.uint64))
        for batch in batches:
            size = batch.num_rows
            n, keys = np.zeros(size, np.int64), np.zeros((2, size), np.uint64)
            registers = np.zeros((size, BANDS * ROWS), np.uint16)
            for words in hasher(batch["text"]):
                values, starts, counts = shingle_values(words, shingle_words)
                full = np.flatnonzero(counts)
                if not len(full):
                    continue
                rows = words.first + full
                for i, row in zip(full, rows):
                    own = np.unique(values[starts[i] : starts[i] + counts[i]])
                    n[row] = len(own)
                    keys[0, row], keys[1, row] = mix(own).sum(), mix(own ^ factors[0]).sum()
                least = np.stack([np.minimum.reduceat(values * f, starts[full]) for f in factors], 1)
                waits = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
                registers[rows] = np.clip(np.floor(1 - np.log(np.maximum(waits, 1e-25)) / np.log(BASE)), 0, 65535)
            bands = mix((registers.reshape(size, BANDS, ROWS) * weights).sum(2, dtype=np.uint64) ^ band_no)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["row"],
                    batch["text_key"],
                    pa.array(n),
                    *(pa.array(k.view(np.int64)) for k in keys),
                    pa.ListArray.from_arrays(np.arange(size + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                ],
                ["doc_id", "row", "text_key", "n", "key1", "key2", "bands", "registers"],
            )

    return run


def _shingler(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            for words in hasher(batch["text"]):
                values, starts, counts = shingle_values(words, shingle_words)
                own = [np.unique(values[s : s + c]).view(np.int64) for s, c in zip(starts, counts)]
                ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["node"].slice(words.first, len(own)),
                        pa.array(np.diff(ends).astype(np.int64)),
                        pa.ListArray.from_arrays(ends, np.concatenate(own)),
                    ],
                    ["node", "n", "shingles"],
                )

    return run


def _estimator(bound: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drops pairs whose registers make a similarity of ``bound`` or more very unlikely."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = np.append(np.arange(0.0, 0.999, 0.02), bound)
        above = lambda x: -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (
                np.frombuffer(b"".join(batch[f"registers_{s}"].to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                for s in "ab"
            )
            n_a, n_b = (batch[f"n_{s}"].to_numpy().astype(float)[:, None] for s in "ab")
            more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
            share = n_a / (n_a + n_b)
            # Share of the union that only one side has, at most the side itself, for every similarity of the grid.
            p = above(np.clip(share - (1 - share) * grid, 1e-9, 1))
            q = above(np.clip(1 - share - share * grid, 1e-9, 1))
            same = np.maximum(1 - p - q, 1e-9)
            fit = more * np.log(p) + less * np.log(q) + (a.shape[1] - more - less) * np.log(same)
            near = fit[:, grid >= bound].max(1) >= fit.max(1) - CLEAR_MISS
            yield pa.RecordBatch.from_arrays(
                [batch["a"].filter(pa.array(near)), batch["b"].filter(pa.array(near))], ["a", "b"]
            )

    return run
