"""Quality classifier: Naive Bayes support vectors over n-gram indicators.

A text's features are which n-grams it holds, never how often:

* words, and pairs of words
* runs of four character classes (each punctuation mark is a class of its own), which catch layout
  and symbols in words never seen before
* runs of repeated words

Each indicator is scaled by the logarithm of its share in good texts to its share in bad ones. A
linear hinge-loss model over them is then fitted by dual coordinate descent, and its margins are
turned into probabilities on rows kept out of the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import WordHasher, grams, mix, text_slices

C = F.col

BITS = 18
CLASS_RUN = 4
REPEATS = 4
SIEVE_ROWS = 500  # texts passed on together, so that copies of them stay small


class Model(NamedTuple):
    weights: np.ndarray  # one for each indicator
    bias: float
    slope: float  # of the margin, for probabilities
    shift: float


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all rows, by their doc_id, that is never learnt from."""
    return F.coalesce(F.crc32(C(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, cost: float = 0.1, passes: int = 12) -> Model:
    """Fit on labelled texts: ``docs`` (doc_id, text), ``labels`` (doc_id, quality 0 or 1).

    The fit takes ``max_rows`` labelled rows outside ``held_out``, spread by a hash of doc_id,
    or all if there are fewer; that bounds what the driver holds. Null labels and texts are left out. With
    one class only, every text gets that class's probability; with no labels, 0.5.
    """
    usable = labels.where(C("quality").isNotNull() & C("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = texts.select("doc_id", "quality", "text").mapInArrow(_indicators, "doc_id bigint, quality int, features binary")
    found = rows.toArrow().to_pandas().sort_values(["doc_id", "quality", "features"])
    good = found.quality.to_numpy() == 1
    features = [np.frombuffer(f, np.uint32) for f in found.features]
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(1 << BITS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    return fit(features, good, cost, passes)


def fit(features: list[np.ndarray], good: np.ndarray, cost: float, passes: int) -> Model:
    """Fit on four fifths of the rows, and the probabilities on the rest."""
    apart = np.arange(len(features)) % 5 == 4
    if len(set(good[apart])) < 2 or len(set(good[~apart])) < 2:
        apart = np.zeros(len(features), bool)
    ratios = log_count_ratios([f for f, a in zip(features, apart) if not a], good[~apart])
    weights, bias = descend([f for f, a in zip(features, apart) if not a], np.where(good[~apart], 1.0, -1.0), ratios, cost, passes)
    weights *= ratios
    checked = apart if apart.any() else ~apart
    margins = np.array([_margin(f, weights, bias) for f, c in zip(features, checked) if c])
    return Model(weights.astype(np.float32), bias, *probabilities(margins, good[checked]))


def log_count_ratios(features: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = [1 + np.bincount(np.concatenate([f for f, g in zip(features, good) if g == side]), minlength=1 << BITS) for side in (True, False)]
    return np.log(counts[0] / (good.sum() + 2)) - np.log(counts[1] / ((~good).sum() + 2))


def _scale(f: np.ndarray) -> float:
    """Texts of any length weigh alike."""
    return 1 / np.sqrt(max(len(f), 1))


def _margin(f: np.ndarray, weights: np.ndarray, bias: float) -> float:
    return float(weights[f].sum() * _scale(f) + bias)


def descend(features: list[np.ndarray], side: np.ndarray, ratios: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss: one bounded variable for each row.

    The rarer class weighs more, so that both have the same total.
    """
    weights, bias, order = np.zeros(len(ratios)), 0.0, np.random.default_rng(0)
    values = [ratios[f] * _scale(f) for f in features]
    norms = np.array([v @ v + 1 for v in values])
    share = (side > 0).mean()
    most = np.where(side > 0, cost / (2 * share), cost / (2 * (1 - share)))
    dual = np.zeros(len(features))
    for _ in range(passes):
        for i in order.permutation(len(features)):
            f, v = features[i], values[i]
            slack = side[i] * (weights[f] @ v + bias) - 1
            new = min(max(dual[i] - slack / norms[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * side[i]
                weights[f] += step * v
                bias += step
                dual[i] = new
    return weights, bias


def probabilities(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the margins, by Newton steps."""
    x = np.stack([margins, np.ones_like(margins)], 1)
    # Softened targets keep the curve finite where margins part the classes.
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    at = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        at += np.clip(np.linalg.solve(curve, x.T @ (aim - p) - 1e-6 * at), -5, 5)
    return float(at[0]), float(at[1])


def scored(docs: DataFrame, model: Model, least: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    ``score`` is the probability that the text is good, from its text alone; null counts as
    empty, and empty texts get the score of a text without features. ``predicted`` is 1 from a score of ``least`` on.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))
    scores = docs.select("doc_id", "text").mapInArrow(_scorer(sent), "doc_id bigint, score double")
    return scores.select("doc_id", held_out().alias("held_out"), "score", (C("score") >= least).cast("int").alias("predicted"))


def good_texts(docs: DataFrame, model: Model, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) that score ``least`` or more."""
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return docs.mapInArrow(_sieve(sent, least), docs.schema)


class FeatureReader:
    """The sorted distinct indicators of each text of a batch."""

    def __init__(self):
        self.words = WordHasher(fold_case=True)
        classes = np.arange(256, dtype=np.uint64)  # punctuation stands for itself
        classes[48:58], classes[65:91], classes[97:123], classes[128:] = 48, 65, 97, 97
        self.classes = classes

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for (_, offsets, data), words in zip(text_slices(texts), self.words(texts)):
            parts = [(words.hashes, words.starts, words.counts), grams(words, 2)]
            parts.append(self._class_runs(offsets, data))
            repeats = self._repeats(words)
            for i in range(len(words.counts)):
                own = [values[starts[i] : starts[i] + counts[i]] >> np.uint64(64 - BITS) for values, starts, counts in parts]
                own.append(repeats[i])
                yield np.unique(np.concatenate(own).astype(np.uint32))

    def _class_runs(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        code = self.classes[data]
        size = max(len(code) - CLASS_RUN + 1, 0)
        runs = np.zeros(size, np.uint64)
        for i in range(CLASS_RUN):
            runs = (runs << np.uint64(8)) | code[i : i + size]
        return mix(runs + np.uint64(1 << 40)), offsets[:-1], np.maximum(np.diff(offsets) - CLASS_RUN + 1, 0)

    def _repeats(self, words) -> list[np.ndarray]:
        """One indicator for each length up to REPEATS that a run of one word reaches."""
        h = words.hashes
        inside = np.ones(len(h), bool)
        inside[words.starts[words.counts > 0]] = False
        again = np.r_[False, h[1:] == h[:-1]][: len(h)] & inside
        marks, run = [], again
        for _ in range(REPEATS):
            marks.append(np.r_[0, np.cumsum(run)])
            run = again & np.r_[False, run][: len(run)]
        codes = mix(np.arange(1, REPEATS + 1, dtype=np.uint64) + np.uint64(1 << 50)) >> np.uint64(64 - BITS)
        ends = words.starts + words.counts
        held = np.stack([m[ends] > m[words.starts] for m in marks], 1)
        return [codes[row] for row in held]


def _indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = FeatureReader()
    for batch in batches:
        features = pa.array([f.tobytes() for f in read(batch["text"])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], features], ["doc_id", "quality", "features"])


def _scores(texts: pa.Array, model: Model, read: FeatureReader) -> np.ndarray:
    margins = np.array([_margin(f, model.weights, model.bias) for f in read(texts)], float)
    return 1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -30, 30)))


def _scorer(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, read = Model(*sent.value), FeatureReader()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(batch["text"], model, read))], ["doc_id", "score"])

    return run


def _sieve(sent, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, read = Model(*sent.value), FeatureReader()
        for batch in batches:
            for own in (batch.slice(at, SIEVE_ROWS) for at in range(0, batch.num_rows, SIEVE_ROWS)):
                yield own.filter(pa.array(_scores(own["text"], model, read) >= least))

    return run
