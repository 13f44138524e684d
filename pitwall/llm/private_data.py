"""Personal data by patterns, and by contexts learnt from what the patterns find.

1. Fixed patterns find mail addresses, IP addresses, card and phone numbers: the seeds.
2. The words before an identifier are its lexical patterns. Seeds and other values that
   look like identifiers form a graph of patterns and values. A pattern's score for a kind
   is the share of its distinct values known to be of that kind; values that only
   high-scoring patterns introduce become known, with that score, and count in the next round.
3. When a round finds nothing new, every place of a discovered value is added to the spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import cut_lineage, discard

C = F.col

KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<kind: int, start: int, end: int>"
CANDIDATE = "struct<kind: int, start: int, end: int, value: string, patterns: array<string>>"

# Runs that can't become a match are taken whole, so that texts are read once, however long a run is.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
RUN = re.compile(r"[^\s,;\"'=<>\[\]]+")
# Digit groups written apart, as in (555) 010-9999.
GROUPS = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])*")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by kind and start, in characters; within a kind they don't overlap."""
    found = []
    if "@" in text:
        found += [(0, *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if not re.search("[0-9]", text):
        return found
    if "." in text:
        found += [(1, *m.span()) for m in IP.finditer(text) if m[1] and all(_byte(p) for p in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and _is_card(m[0])]
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return found


def _byte(part: str) -> bool:
    digits = part.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _is_card(value: str) -> bool:
    digits = [int(c) for c in value if "0" <= c <= "9"]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _odd_values(text: str) -> Iterator[tuple[int, int]]:
    """Places of digit groups written apart, then of other runs, that hold four digits or an @."""
    for m in GROUPS.finditer(text):
        if re.search(r"[\x20()]", m[0]) and sum(c.isdigit() for c in m[0]) >= 4:
            yield m.span()
    for m in RUN.finditer(text):
        first = re.search("[0-9@]", m[0])
        if first:
            skipped = max(m[0].rfind(c, 0, first.start()) for c in ":()") + 1
            value = m[0][skipped:].rstrip(".!?)")
            if "@" in value[1:] or sum(c.isdigit() for c in value) >= 4:
                yield m.start() + skipped, m.start() + skipped + len(value)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int | None, int, int, str, list[str]]]:
    """Seeds, and other values with an @ or four digits, each with the one and the two words before it."""
    places = [(start, end, kind) for kind, start, end in spans]
    if "@" in text or re.search("[0-9]", text):
        taken = bytearray(len(text))
        for start, end, _ in places:
            taken[start:end] = b"\1" * (end - start)
        for start, end in _odd_values(text):
            if taken.find(1, start, end) < 0:
                taken[start:end] = b"\1" * (end - start)
                places.append((start, end, None))
    out = []
    for start, end, kind in sorted(places, key=lambda p: p[:2]):
        before = re.sub("[0-9]+", "0", text[max(0, start - 60) : start].lower()).split()[-2:]
        patterns = [" ".join(before[-n:]) for n in (1, 2) if len(before) >= n]
        out.append((kind, start, end, text[start:end].lower(), patterns))
    return out


def private_spans(docs: DataFrame, least_score: float = 0.8, least_seeds: int = 5) -> DataFrame:
    """(doc_id, base, found) for every row of ``docs`` (doc_id, text): spans as arrays of kind, start and end.

    ``base`` holds what the fixed patterns find, ``found`` what contexts add. A context
    counts if it introduces at least ``least_seeds`` distinct known values of a kind and they are
    ``least_score`` of all its values or more. A null text has no spans.
    """
    read = cut_lineage(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
            _reader, f"doc_id bigint, row bigint, base array<{SPAN}>, places array<{CANDIDATE}>"
        )
    )
    places = read.where(F.size("places") > 0).select("row", F.explode("places").alias("p")).select("row", "p.*")
    places = places.withColumn("value", F.xxhash64("value"))
    known = discovered_values(places, least_score, least_seeds)
    new = (
        places.where("kind is null")
        .drop("kind")
        .join(known, "value")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("found"))
    )
    joined = read.drop("places").join(new, "row", "left")
    return joined.select("doc_id", "base", F.coalesce("found", F.array().cast(f"array<{SPAN}>")).alias("found"))


def discovered_values(places: DataFrame, least_score: float, least_seeds: int) -> DataFrame:
    """(value, kind) of values that no fixed pattern matches and high-scoring contexts introduce."""
    edges = cut_lineage(places.select("value", F.explode("patterns").alias("pattern")).distinct())
    sizes = cut_lineage(edges.groupBy("pattern").agg(F.count("*").alias("values")).where(C("values") >= least_seeds))
    known = cut_lineage(places.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind")).withColumn("score", F.lit(1.0)))
    seeds = known.select("value")
    while True:
        scores = edges.join(known, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count("*").alias("n"))
        good = scores.join(sizes, "pattern").where((C("n") >= least_seeds) & (C("sum") >= least_score * C("values")))
        good = good.select("pattern", "kind", (C("sum") / C("values")).alias("score"))
        new = edges.join(good, "pattern").join(known.select("value"), "value", "left_anti")
        new = cut_lineage(new.groupBy("value").agg(F.max_by("kind", F.struct("score", -C("kind"))).alias("kind"), F.max("score").alias("score")))
        if new.isEmpty():
            discard(new, edges, sizes)
            return known.join(seeds, "value", "left_anti").select("value", "kind")
        known = cut_lineage(known.unionByName(new))


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")])
    place = pa.struct([*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
    for batch in batches:
        base, places = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            spans = base_spans(text)
            base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            places.append([dict(zip(("kind", "start", "end", "value", "patterns"), c)) for c in candidates(text, spans)])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row"], pa.array(base, pa.list_(span)), pa.array(places, pa.list_(place))],
            ["doc_id", "row", "base", "places"],
        )
