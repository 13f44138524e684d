"""Mixing sources to target weights by a low-discrepancy schedule.

1. The words of a source, its documents in shuffled order, are one run that may repeat. It is cut into blocks of equal length.
2. The mix is a row of slots of one block each. Slot i belongs to the source in whose share of the targets,
   laid end to end, the fractional part of i times the golden ratio falls. Any stretch of slots so holds every source close to its share.
3. A source's k-th slot takes its k-th block, and its last block ends at the target, so each source meets its target to the word.

A source far smaller than others would need tiny blocks for all. Sources whose targets lie within a factor of 16 so have
a schedule of their own, and all schedules run side by side over the whole mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.ordering import running_totals
from pitwall.llm.words import IDENTITY, identity, word_count
from pitwall.session import cut_lineage

C = F.col

GOLDEN = (5**0.5 - 1) / 2
SPREAD = 16  # how far targets within one schedule lie apart at most
LEAST_BLOCKS = 16  # blocks of the smallest source of a schedule, unless it has fewer words
#: Slots by which a source can fall behind its share; for 2**60 points of this sequence it stays under 15.
LAG = 16
#: Weights 1, 2, 3, repeating, over the sources in code point order with null last.
IN_TURN = "1 + place % 3"


def targets(sizes: DataFrame, weight: str = IN_TURN, most: float = 3.0) -> DataFrame:
    """``sizes`` (source, source_size, ...) with ``target``: the total size shared by weight, at most ``most`` times a source's own size.

    What a source can't take is shared by weight among those that still can. ``weight`` is SQL that may use the
    columns of ``sizes`` and ``place``, which numbers the sources from 0 in code point order with null last.
    ``most`` is 1 or more.
    """
    placed = running_totals(sizes.withColumn("one", F.lit(1).cast("bigint")), [C("source").isNull(), C("source")], ["one"])
    weighed = cut_lineage(placed.withColumnRenamed("one_before", "place").withColumn("weight", F.expr(weight).cast("double")).drop("one", "place"))
    unit, full = 0.0, F.lit(False)
    while True:
        # Each round shares what full sources leave over, which can fill more of them.
        given = F.when(full, most * C("source_size")).otherwise(0.0)
        own = F.when(full, 0.0).otherwise(C("weight"))
        left, open_ = weighed.agg(F.sum("source_size") - F.sum(given), F.sum(own)).first()
        if not open_ or left / open_ <= unit * (1 + 1e-12):
            break
        unit = left / open_
        full = C("weight") * unit >= most * C("source_size")
    return weighed.withColumn("target", F.when(full, most * C("source_size")).otherwise(C("weight") * unit)).drop("weight")


def schedule(sources: DataFrame) -> DataFrame:
    """Slots of the mix for ``sources`` (source, wanted: the words to take of each, over 0).

    Columns: source, block (from 0), block_size (words) and at (where in the mix the slot lies, from 0 to 1).
    """
    spark = sources.sparkSession
    level = F.floor(F.log2("wanted") / F.log2(F.lit(SPREAD)))
    shares = cut_lineage(running_totals(sources.select("source", "wanted", level.alias("level")), [C("level"), C("source")], ["wanted"]))
    # Levels are logarithms of word counts, so there are 16 at most.
    levels = shares.groupBy("level").agg(F.count("*").alias("n"), F.sum("wanted").alias("total"), F.min("wanted_before").alias("first")).collect()
    slots, spans = [], []
    for r in levels:
        size = max(1, r.total // (LEAST_BLOCKS * SPREAD * r.n))
        count = -(-r.total // size) + LAG * SPREAD * r.n
        # Points and shares meet in cells, as many as there are sources.
        cell = lambda place: F.floor((place - r.first).cast("double") / r.total * r.n)
        level = F.lit(r.level).alias("level")
        point = r.first + (C("id") + 1) * GOLDEN % 1 * r.total
        at = F.least(C("id") / (r.total / size), F.lit(1.0))
        slots.append(spark.range(count).select(level, "id", point.alias("point"), cell(point).alias("cell"), F.lit(size).cast("bigint").alias("block_size"), at.alias("at")))
        begin, end = C("wanted_before"), C("wanted_before") + C("wanted")
        cells = F.explode(F.sequence(cell(begin), cell(end))).alias("cell")
        spans.append(shares.where(C("level") == r.level).select(level, "source", begin.alias("begin"), end.alias("end"), cells))
    if not slots:
        return spark.createDataFrame([], "source string, block bigint, block_size bigint, at double")
    held = reduce(DataFrame.unionAll, slots).join(reduce(DataFrame.unionAll, spans), ["level", "cell"]).where("begin <= point and point < end")
    # A source has some hundred to a few thousand slots, whatever its size.
    ranked = F.row_number().over(Window.partitionBy("level", "begin").orderBy("id")) - 1
    return held.select("source", ranked.cast("bigint").alias("block"), "block_size", "at")


def mixed(docs: DataFrame, weight: str = IN_TURN, most: float = 3.0) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Columns: doc_id, text_key (a hash of the text), source, size (words; 0 for null), source_size, target (words
    the mix should take of the source), taken (words it takes of the document, repeats
    counted) and places (where in the mix, from 0 to 1, each copy of the document starts). Results depend on the rows
    alone, not on their order, so reruns agree. Null is a source like any other. Texts without words go where
    the next text of their source starts. For ``weight`` and ``most`` see ``targets``.
    """
    rows = docs.select(C("doc_id"), F.xxhash64("text").alias("text_key"), C("source"), word_count(C("text")).alias("size"))
    rows = rows.withColumn("row", F.lit(1).cast("bigint"))
    ordered = cut_lineage(running_totals(rows, [C("source"), F.xxhash64("doc_id", "text_key")], ["size", "row"]))
    sizes = ordered.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("size_before").alias("first"))
    wanted = F.least(F.round("target"), F.floor(most * C("source_size"))).cast("bigint")
    sources = cut_lineage(targets(sizes, weight, most).withColumn("wanted", wanted))
    slots = cut_lineage(schedule(sources.where("wanted > 0")))
    blocks = slots.groupBy(C("source").alias("other_source")).agg(F.first("block_size").alias("block_size"))
    known = sources.join(blocks, C("source").eqNullSafe(C("other_source")), "left").drop("other_source").withColumnRenamed("source", "other_source")
    placed = ordered.join(known, C("source").eqNullSafe(C("other_source"))).drop("other_source")
    # Each repetition of the source's run that the target reaches has its own copy of the document.
    start = F.least(C("size_before") - C("first"), C("source_size") - 1)
    turns = F.ceil((C("wanted") - start) / F.greatest("source_size", F.lit(1)))
    copies = F.when((C("wanted") > 0) & (turns > 0), F.transform(F.sequence(F.lit(0).cast("bigint"), turns - 1), lambda t: t * C("source_size") + start))
    kept = ["row_before", "doc_id", "text_key", "source", "size", "source_size", "target"]
    copied = placed.select(*kept, "wanted", "block_size", F.explode_outer(copies).alias("begin"))
    end = F.least(C("begin") + C("size"), C("wanted"))
    last = F.greatest(end - 1, C("begin"))
    whole = F.sequence(F.floor(C("begin") / C("block_size")), F.floor(last / C("block_size")))
    parts = copied.select(*kept, "begin", end.alias("end"), F.explode_outer(whole).alias("part"))
    slots = slots.withColumnRenamed("source", "other_source")
    met = parts.join(slots, C("source").eqNullSafe(C("other_source")) & (C("part") == C("block")), "left")
    of_block = F.least("end", (C("block") + 1) * C("block_size")) - F.greatest("begin", C("block") * C("block_size"))
    starts = F.when(C("begin") >= C("block") * C("block_size"), C("at"))
    return (
        met.groupBy(*kept)
        .agg(F.coalesce(F.sum(F.greatest(of_block, F.lit(0))), F.lit(0)).alias("taken"), F.sort_array(F.collect_list(starts)).alias("places"))
        .drop("row_before")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix starts a copy of it; options as for ``mixed``.

    Rows that repeat both doc_id and text are taken equally often.
    """
    times = mixed(docs, **options).select(F.size("places").alias("copies"), *identity(C("text_key"))).groupBy(*IDENTITY)
    times = times.agg(F.min("copies").alias("copies")).where("copies > 0")
    keyed = docs.select(F.struct("*").alias("whole"), *identity(F.xxhash64("text"))).join(times, IDENTITY)
    return keyed.select("whole", F.explode(F.sequence(F.lit(1), C("copies")))).select("whole.*")
