"""Cross-entropy difference: which texts read more like a target than like the whole corpus.

Two models of word pairs, one of target texts and one of all texts, share a vocabulary,
which is a fixed number of bins that words and pairs are hashed to. Spark counts both over all
documents; the number of bins bounds the models whatever the corpus holds. A text's score is
its mean loss per word under the corpus model less that under the target model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import WordHasher, Words, mix

C = F.col

WORD_BITS = 17
PAIR_BITS = 19
BACKOFF = 4.0  # words' worth of trust in single-word shares when pairs are rare


class Counts(NamedTuple):
    """Row 0 counts the target, row 1 all texts."""

    words: np.ndarray
    pairs: np.ndarray


def gather(docs: DataFrame, is_target: Column) -> Counts:
    """Count words and pairs of every row of ``docs`` (text, and what ``is_target`` needs)."""
    marked = docs.select("text", F.coalesce(is_target, F.lit(False)).alias("target"))
    parts = marked.mapInArrow(_counter, "bin int, target bigint, background bigint")
    table = parts.groupBy("bin").agg(F.sum("target").alias("target"), F.sum("background").alias("background")).toArrow()
    both = np.zeros((2, (1 << WORD_BITS) + (1 << PAIR_BITS)))
    both[:, table["bin"].to_numpy()] = table["target"].to_numpy(), table["background"].to_numpy()
    return Counts(both[:, : 1 << WORD_BITS], both[:, 1 << WORD_BITS :])


def scored(docs: DataFrame, counts: Counts) -> DataFrame:
    """(doc_id, n_words, target_loss, corpus_loss, score) for every row of ``docs`` (doc_id, text).

    Losses are mean negative log-probabilities a word. A higher ``score`` reads more like the target. Texts
    without words, null included, have losses and a score of 0. With no target texts, the target model is uniform.
    """
    shares = (counts.words + 1) / (counts.words.sum(1, keepdims=True) + counts.words.shape[1])
    sent = docs.sparkSession.sparkContext.broadcast((counts.words.astype(np.float32), counts.pairs.astype(np.float32), shares))
    schema = "doc_id bigint, n_words bigint, target_loss double, corpus_loss double"
    losses = docs.select(C("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_scorer(sent), schema)
    return losses.withColumn("score", C("corpus_loss") - C("target_loss"))


def bins(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's bin, the bin of the pair that it ends, and whether it has a word before it."""
    h = words.hashes
    follows = np.ones(len(h), bool)
    follows[words.starts[words.counts > 0]] = False
    pairs = mix(h + np.uint64(3) * np.r_[np.uint64(0), h[:-1]][: len(h)])
    shift = lambda x, bits: (x >> np.uint64(64 - bits)).astype(np.int64)
    return shift(h, WORD_BITS), shift(pairs, PAIR_BITS), follows


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(fold_case=True)
    both = np.zeros((2, (1 << WORD_BITS) + (1 << PAIR_BITS)), np.int64)
    for batch in batches:
        target = batch["target"].to_numpy(zero_copy_only=False)
        for words in hasher(batch["text"]):
            single, pair, follows = bins(words)
            wanted = np.repeat(target[words.first : words.first + len(words.counts)], words.counts)
            for row, keep in ((0, wanted), (1, slice(None))):
                both[row, : 1 << WORD_BITS] += np.bincount(single[keep], minlength=1 << WORD_BITS)
                both[row, 1 << WORD_BITS :] += np.bincount(pair[keep][follows[keep]], minlength=1 << PAIR_BITS)
    used = np.flatnonzero(both[1]).astype(np.int32)
    for at in range(0, len(used), 1 << 16):
        own = used[at : at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(both[0, own]), pa.array(both[1, own])], ["bin", "target", "background"])


def _scorer(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        word_counts, pair_counts, shares = sent.value
        for batch in batches:
            n, losses = np.zeros(batch.num_rows, np.int64), np.zeros((2, batch.num_rows))
            for words in hasher(batch["text"]):
                single, pair, follows = bins(words)
                before = np.r_[0, single[:-1]][: len(single)]
                own = np.arange(words.first, words.first + len(words.counts))
                n[own] = words.counts
                for m in range(2):
                    share = shares[m, single]
                    backed = (pair_counts[m, pair] + BACKOFF * share) / (word_counts[m, before] + BACKOFF)
                    loss = np.r_[0, np.cumsum(-np.log(np.minimum(np.where(follows, backed, share), 1)))]
                    losses[m, own] = (loss[words.starts + words.counts] - loss[words.starts]) / np.maximum(words.counts, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n), *map(pa.array, losses)], ["doc_id", "n_words", "target_loss", "corpus_loss"]
            )

    return run
