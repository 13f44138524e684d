"""Texts that hold benchmark questions, also with other numbers, names or units.

Every word is reduced to a template: numbers, names and units become typed slots, other
words lose case and punctuation. Windows of eight template words are joined by hash to
those of the benchmark. A document can hold a question more than once, with other values each time. Windows that lie
equally far from their places in the question are one occurrence, and its slots show whether the question
was re-parameterised in a consistent way. Names are known by their capitals, so questions are also looked for with their names as plain
words, which finds them in texts all in lower or upper case. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import cut_lineage

C = F.col

WINDOW = 8
NAME = "\u0001"
LITERALS = 4  # a window of the benchmark needs so many words that aren't slots
PUNCTUATION = ".,;:!?\"'()[]{}<>*_#`~|“”‘’«»¿¡…"
UNITS = (
    "mm cm m km in ft mi mg g kg lb oz ml l s min h hours minutes seconds days weeks months years "
    "metres meters kilometres kilometers miles grams kilograms pounds litres liters percent dollars euros"
).split()
#: Windows of the benchmark, of some 50 bytes each, that every executor may hold.
BROADCAST_ROWS = 1_000_000


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, consistency: float = 0.75) -> DataFrame:
    """(doc_id, item_id, windows, coverage, consistency) of documents that hold benchmark questions.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``windows`` counts the
    question's template windows that the document holds, ``coverage`` is their share of all the question's windows,
    and ``consistency`` is 1 if, in each occurrence, each slot value of the question stands for one value of
    the document and the other way round. Occurrences under that bound don't count, and pairs under the bound of ``coverage`` are left out.
    Rows with a null id or text, and questions of fewer than eight words, match nothing. Rows that repeat an id count as one text.
    Copies that capitalise every word are found only as far as their words are slots in the question too.
    """
    forms = [benchmark.select("item_id", F.lit(form).alias("form"), text.alias("text")) for form, text in enumerate((C("text"), F.lower("text")))]
    asked = forms[0].unionAll(forms[1]).where("item_id is not null").select("item_id", "form", F.explode(_windows(C("text"))).alias("w"))
    asked = cut_lineage(asked.where(C("w.literals") >= LITERALS).select("item_id", "form", "w.hash", "w.place", "w.first", "w.last").distinct())
    totals = asked.groupBy("item_id", "form").agg(F.count_distinct("place").alias("total"))
    held = docs.where("doc_id is not null").select("doc_id", F.explode(_windows(C("text"), literals=False)).alias("w"))
    held = held.select("doc_id", "w.hash", C("w.place").alias("doc_place"), C("w.first").alias("doc_first"), C("w.last").alias("doc_last"))
    small = asked.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    matched = held.join(F.broadcast(asked) if small else asked, "hash")

    keys = ["doc_id", "item_id", "form"]
    slots = lambda end: F.collect_set(F.when(C(end).isNotNull(), F.struct(C(end).alias("asked"), C(f"doc_{end}").alias("held"))))
    # No set outgrows the question: an occurrence has one window for each of its places.
    found = matched.groupBy(*keys, (C("doc_place") - C("place")).alias("shift")).agg(
        F.collect_set("place").alias("places"), F.array_union(slots("first"), slots("last")).alias("slots")
    )
    values = lambda side: F.size(F.array_distinct(C(f"slots.{side}")))
    agree = F.when(F.size("slots") > 0, (values("asked") + values("held")) / (2 * F.size("slots"))).otherwise(1.0)
    found = found.withColumn("consistency", agree).where(C("consistency") >= consistency)
    found = found.select(*keys, "consistency", F.explode("places").alias("place")).groupBy(*keys)
    found = found.agg(F.count_distinct("place").alias("windows"), F.min("consistency").alias("consistency")).join(totals, ["item_id", "form"])
    found = found.withColumn("coverage", C("windows") / C("total")).where(C("coverage") >= coverage)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "windows", "consistency")).alias("best"))
    return best.select("doc_id", "item_id", "best.windows", "best.coverage", "best.consistency")


def _windows(text: Column, literals: bool = True) -> Column:
    """Windows as structs: hash, place, the slot values of the first and the last word, and the number of words that aren't slots."""
    # A capitalised word after one that ends no sentence is a name; the mark outlives lower case.
    marked = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[^.!?:\s]\s)", NAME)
    words = F.filter(F.split(F.translate(F.lower(marked), PUNCTUATION, ""), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    is_number = lambda w: F.ascii(w).between(48, 57)
    is_slot = lambda w: F.ascii(w).between(48, 57) | F.startswith(w, F.lit(NAME))

    def key(word: Column, before: Column) -> Column:
        unit = word.isin(UNITS) & is_number(before)
        return F.xxhash64(F.when(F.startswith(word, F.lit(NAME)), NAME).when(is_number(word), "0").when(unit, "1").otherwise(word))

    def windows(w: Column, keys: Column) -> Column:
        def window(first: Column, i: Column) -> Column:
            end = F.get(w, i + WINDOW - 1)
            value = lambda x: F.when(is_slot(x), x)
            joined = F.xxhash64(*(F.get(keys, i + n) for n in range(WINDOW)))
            fields = [joined.alias("hash"), i.alias("place"), value(first).alias("first"), value(end).alias("last")]
            if literals:
                own = F.slice(w, i + 1, F.lit(WINDOW))
                fields.append(F.size(F.filter(own, lambda x: ~is_slot(x))).alias("literals"))
            return F.struct(*fields)

        return F.slice(F.transform(w, window), 1, F.greatest(F.size(w) - WINDOW + 1, F.lit(0)))

    given = lambda value, then: F.get(F.transform(F.array(value), then), F.lit(0))
    return given(words, lambda w: given(F.transform(w, lambda x, i: key(x, F.get(w, i - 1))), lambda keys: windows(w, keys)))
