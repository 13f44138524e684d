"""Passages that a document shares with an earlier one, removed line by line.

1. A passage's key is the hash of the lines from one line on that reach a minimum length, so
   it says more than a short line would. Each key points to the earliest document that
   holds it, which makes as many pairs as documents, not as pairs of documents, however many share a
   passage.
2. Each pair is aligned by patience diff, and common blocks of the minimum length are deleted from the later
   document. An alignment keeps the order of both, so passages that moved or repeat have no place in it:
   lines that it leaves, and that the earlier document holds somewhere, are looked up in runs of the minimum
   length. What is left is compared again until nothing more is shared.
3. The earliest copy of a line is never deleted.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.id_sets import marked
from pitwall.llm.words import WordHasher, mix, text_slices
from pitwall.session import cut_lineage, discard

C = F.col

KEY = ["doc_key", "text_key"]


def without_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """(doc_id, text, n_removed) for every row of ``docs`` (doc_id, text).

    ``n_removed`` counts the lines taken out. Documents are ordered by doc_id, those without
    one last, then by a hash of the text. Rows with equal doc_id and text are one document: they are not
    compared with each other. A null text stays null. A text whose lines are all removed is empty.
    """
    # Ids that are missing sort last.
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_key"), F.xxhash64("text").alias("text_key"))
    read = keyed.select(*KEY, "text").mapInArrow(
        _reader(min_bytes), "doc_key bigint, text_key bigint, lines array<bigint>, sizes array<int>, places array<int>, passages array<bigint>"
    )
    lines = cut_lineage(read)
    holders = lines.select(*KEY, F.explode("passages").alias("passage"))
    owners = holders.groupBy("passage").agg(F.min(F.struct(*KEY)).alias("first"), F.max(F.struct(*KEY)).alias("last"))
    owners = owners.where("first != last").select("passage", *(C(f"first.{k}").alias(f"first_{k}") for k in KEY))
    pairs = holders.join(owners, "passage").where((C("doc_key") != C("first_doc_key")) | (C("text_key") != C("first_text_key")))
    pairs = pairs.select(*KEY, *(f"first_{k}" for k in KEY)).distinct()
    unique = lines.drop("passages").dropDuplicates(KEY)
    first = unique.select(C("doc_key").alias("first_doc_key"), C("text_key").alias("first_text_key"), C("lines").alias("first_lines"))
    both = pairs.join(first, ["first_doc_key", "first_text_key"]).join(unique, KEY)
    removed = both.select(*KEY, "lines", "sizes", "places", "first_lines").mapInArrow(
        _comparer(min_bytes), "doc_key bigint, text_key bigint, removed array<int>"
    )
    removed = removed.groupBy(*KEY).agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))
    removed = cut_lineage(removed.where(F.size("removed") > 0))
    discard(lines)
    own = F.split("text", "\n")
    kept = lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), C("removed")), lambda i: F.get(x, i))
    text = F.get(F.transform(F.array(own), lambda x: F.array_join(kept(x), "\n")), F.lit(0))
    # Only texts that may lose lines move to meet them.
    split = marked(keyed, removed, "doc_key", "found")
    whole = split.where(~C("found")).select("doc_id", "text", F.lit(0).alias("n_removed"))
    return whole.unionByName(
        split.where("found").join(removed, KEY, "left").select(
            "doc_id",
            F.when(C("removed").isNull(), C("text")).otherwise(text).alias("text"),
            F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        )
    )


def shared(lines: Sequence[int], sizes: Sequence[int], first: Sequence[int], min_bytes: int) -> list[int]:
    """Indexes of the ``lines`` in runs of ``min_bytes`` or more that ``first`` holds too.

    Lines that become neighbours when others are taken out count as a run.
    """
    size_of, known = dict(zip(lines, sizes)), set(first)
    left, found, held = list(range(len(lines))), set(), None
    while True:
        own, before = [lines[i] for i in left], len(found)
        for begin, end in aligned(own, first):
            if sum(sizes[i] for i in left[begin:end]) >= min_bytes:
                found.update(left[begin:end])
        if any(i not in found and lines[i] in known for i in left):
            if held is None:
                # A line that only ``first`` holds matches nothing, whatever its size.
                held = {tuple(first[b:e]) for b, e in shortest_runs([size_of.get(x, min_bytes) for x in first], min_bytes)}
            for b, e in shortest_runs([sizes[i] for i in left], min_bytes):
                if not found.issuperset(left[b:e]) and tuple(own[b:e]) in held:
                    found.update(left[b:e])
        if len(found) == before:
            return sorted(found)
        left = [i for i in left if i not in found]


def aligned(own: Sequence[int], other: Sequence[int]) -> list[tuple[int, int]]:
    """Patience diff: (begin, end) in ``own`` of the blocks that it shares with ``other``, in the order of both.

    Lines found once in either are the anchors. The longest chain of them that ascends in both is kept,
    and each anchor grows to both sides as far as the lines agree.
    """
    here, there = _found_once(own), _found_once(other)
    blocks, end, other_end = [], 0, 0
    for i, j in ascending([(i, there[x]) for x, i in here.items() if x in there]):
        if i < end:
            continue  # within the block before it
        begin, back = i, j
        while begin > end and back > other_end and own[begin - 1] == other[back - 1]:
            begin, back = begin - 1, back - 1
        end, other_end = i + 1, j + 1
        while end < len(own) and other_end < len(other) and own[end] == other[other_end]:
            end, other_end = end + 1, other_end + 1
        blocks.append((begin, end))
    return blocks


def _found_once(lines: Sequence[int]) -> dict[int, int]:
    times = Counter(lines)
    return {x: i for i, x in enumerate(lines) if times[x] == 1}


def ascending(pairs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest chain of ``pairs``, given by ascending first number, whose second numbers ascend too."""
    tops, ends, before = [], [], []
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(ends[pile - 1] if pile else None)
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [n]
    chain, n = [], ends[-1] if ends else None
    while n is not None:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def shortest_runs(sizes: Sequence[int], least: int) -> set[tuple[int, int]]:
    """(begin, end) of the shortest runs that sum to ``least`` from each place on, and up to each place.

    Together, those within any longer run cover all of it.
    """
    ends = [0, *accumulate(sizes)]
    onward = {(b, bisect_left(ends, ends[b] + least)) for b in range(len(sizes)) if ends[-1] - ends[b] >= least}
    return onward | {(bisect_right(ends, ends[e] - least) - 1, e) for e in range(1, len(ends)) if ends[e] >= least}


def _reader(min_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(blanks="\n")  # words between line ends are lines
        for batch in batches:
            for (_, offsets, data), lines in zip(text_slices(batch["text"]), hasher(batch["text"])):
                begin, end = hasher.spans(offsets, data)
                n, h = len(begin), lines.hashes
                ends = np.r_[0, np.cumsum(end - begin)]
                until = np.searchsorted(ends, ends[:-1] + min_bytes)  # one past the last line of each passage
                sums = np.r_[np.uint64(0), np.cumsum(mix(h) * hasher.powers[:n])]
                full = until <= np.repeat(lines.starts + lines.counts, lines.counts)
                first, last = np.flatnonzero(full), until[full]
                passages = mix((sums[last] - sums[first]) * hasher.inverses[first])
                breaks = np.r_[0, np.cumsum(data == 10)]
                place = breaks[begin] - np.repeat(breaks[offsets[:-1]], lines.counts)
                own = batch.slice(lines.first, len(lines.counts))
                to_list = lambda values, splits: pa.ListArray.from_arrays(splits.astype(np.int32), values)
                splits = np.r_[lines.starts, n]
                yield pa.RecordBatch.from_arrays(
                    [
                        own["doc_key"],
                        own["text_key"],
                        to_list(h.view(np.int64), splits),
                        to_list((end - begin).astype(np.int32), splits),
                        to_list(place.astype(np.int32), splits),
                        to_list(passages.view(np.int64), np.searchsorted(first, splits)),
                    ],
                    ["doc_key", "text_key", "lines", "sizes", "places", "passages"],
                )

    return run


def _comparer(min_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = []
            for lines, sizes, places, first in zip(*(batch[c].to_pylist() for c in ("lines", "sizes", "places", "first_lines"))):
                removed.append([places[i] for i in shared(lines, sizes, first, min_bytes)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_key"], batch["text_key"], pa.array(removed, pa.list_(pa.int32()))], ["doc_key", "text_key", "removed"]
            )

    return run
