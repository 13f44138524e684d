"""Quality rules: a table of thresholds compiled into one projection of Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import BLANKS

C = F.col

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is it that with for "
    "le la les des un une en et du que "
    "der die das und ein den von mit ist zu "
    "el los las de se por con para una y"
).split()


class Rule(NamedTuple):
    """A text passes if ``value``, a measure or a ratio of two, lies from ``low`` to ``high``."""

    name: str
    value: str
    per: str | None
    low: float
    high: float


RULES = (
    Rule("length", "n_words", None, 50, 1_000_000),
    Rule("word_length", "word_chars", "n_words", 2.5, 12),
    Rule("symbols", "n_symbols", "n_words", 0, 0.1),
    Rule("shouting", "n_exclamations", "n_words", 0, 0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", 0, 0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0, 0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.06, 1),
)


def measured(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures and verdicts for every row of ``docs`` (doc_id, text).

    Measures (bigint; 0 for null and empty texts): n_words; word_chars, characters in words;
    n_symbols; n_exclamations; n_lines, lines with a word; n_dup_lines, those equal to an
    earlier one; n_repeat_words, words in three-word windows that occur twice or more; and
    n_stop_words. ``failed`` lists the rules that the text breaks, ``kept`` says that there
    are none. A ratio to 0 is 0.
    """
    text = F.coalesce("text", F.lit(""))
    row = docs.select("doc_id", _given(text, _measures).alias("m"))
    value = lambda r: C(f"m.{r.value}") / F.greatest(C(f"m.{r.per}"), F.lit(1)) if r.per else C(f"m.{r.value}")
    broken = F.filter(F.array(*(F.when(~value(r).between(r.low, r.high), F.lit(r.name)) for r in rules)), lambda name: name.isNotNull())
    return row.select("doc_id", "m.*", broken.alias("failed")).withColumn("kept", F.size("failed") == 0)


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _measures(text: Column) -> Column:
    count = lambda chars: (F.length(text) - F.length(F.translate(text, chars, ""))).cast("bigint")
    size = lambda array: F.size(array).cast("bigint")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    by_words = _given(
        words,
        lambda w: F.struct(
            size(w).alias("n_words"),
            _repeat_words(w).cast("bigint").alias("n_repeat_words"),
            size(F.filter(w, lambda x: x.isin(STOP_WORDS))).alias("n_stop_words"),
        ),
    )
    by_lines = _given(lines, lambda x: F.struct(size(x).alias("n_lines"), (size(x) - size(F.array_distinct(x))).alias("n_dup_lines")))
    return _given(
        F.struct(by_words.alias("w"), by_lines.alias("l")),
        lambda x: F.struct(
            x.w.n_words.alias("n_words"),
            F.length(F.translate(text, BLANKS, "")).cast("bigint").alias("word_chars"),
            count(SYMBOLS).alias("n_symbols"),
            count("!").alias("n_exclamations"),
            x.l.n_lines.alias("n_lines"),
            x.l.n_dup_lines.alias("n_dup_lines"),
            x.w.n_repeat_words.alias("n_repeat_words"),
            x.w.n_stop_words.alias("n_stop_words"),
        ),
    )


def _repeat_words(words: Column) -> Column:
    """Words covered by three-word windows that the text holds twice or more."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    windows = F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return _given(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)))


def _covered(windows: Column) -> Column:
    """Sorted by hash, equal windows lie side by side."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = lambda s: F.filter(s, lambda x, i: x.h.eqNullSafe(F.get(s, i - 1).h) | x.h.eqNullSafe(F.get(s, i + 1).h))
    spots = F.transform(_given(placed, twice), lambda x: F.array(x.i, x.i + 1, x.i + 2))
    return F.size(F.array_distinct(F.flatten(spots)))
