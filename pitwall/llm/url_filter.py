"""URL filter: rules for known hosts and paths, and a logistic regression for all other URLs.

The model sees hashed runs of characters of host and path, learnt from a small table of
labelled URLs, so it also knows hosts that merely resemble those labelled. Rules are compiled
into one Spark expression; judging URLs needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

C = F.col

RUNS = (3, 5)
BUCKETS = 1 << 12


class Rule(NamedTuple):
    """Holds for ``host`` and all hosts below it, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that holds, as a struct of its text and verdict; null if none does.

    ``rules`` is a list written by people: every rule adds a comparison to each row. Rules of
    equal length count in their order.
    """
    cases = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path)
        cases = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(cases)
    return cases


def train(labelled: DataFrame, strength: float = 1e-3) -> PipelineModel | None:
    """Fit on ``labelled`` (url, blocked 0 or 1), a table small enough for people to have labelled.

    Rows without url or label are left out; None if none is left.
    """
    known = labelled.where("url is not null and blocked is not null").select("url", C("blocked").cast("double").alias("blocked"))
    if known.isEmpty():
        return None
    stages = []
    for part in ("host", "path"):
        for n in RUNS:
            stages.append(NGram(n=n, inputCol=f"{part}_characters", outputCol=f"{part}_{n}"))
            stages.append(HashingTF(numFeatures=BUCKETS, binary=True, inputCol=f"{part}_{n}", outputCol=f"{part}_{n}_hashed"))
    stages.append(VectorAssembler(inputCols=[f"{part}_{n}_hashed" for part in ("host", "path") for n in RUNS], outputCol="features"))
    features = PipelineModel(stages)
    model = LogisticRegression(labelCol="blocked", regParam=strength, standardization=False, tol=1e-4)
    return PipelineModel([*stages, model.fit(features.transform(_characters(known)))])


def _characters(urls: DataFrame) -> DataFrame:
    """``urls`` with the characters of host and path, each between two marks so that runs know where they begin and end."""
    whole = lambda part: F.split(F.concat(F.lit("^"), part, F.lit("$")), "")
    return urls.withColumns({"host_characters": whole(host_of(C("url"))), "path_characters": whole(path_of(C("url")))})


def judged(pages: DataFrame, model: PipelineModel | None, rules: Sequence[Rule] = (), least: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, score, verdict) for every row of ``pages`` (page_id, url).

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that holds, else ``block`` for a ``score`` of
    ``least`` or more, the model's probability that the URL is one to block. Null and malformed
    URLs count as an empty host and path. Without a model the score is 0. Other columns are ignored.
    """
    urls = pages.select("page_id", "url")
    if model:
        urls = model.transform(_characters(urls)).withColumn("score", vector_to_array("probability")[1])
    else:
        urls = urls.withColumn("score", F.lit(0.0))
    parts = urls.select("page_id", host_of(C("url")).alias("host"), path_of(C("url")).alias("path"), "score")
    ruled = parts.withColumn("by_rule", deciding_rule(C("host"), C("path"), rules))
    by_model = F.when(C("score") >= least, "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "by_rule.rule", "score", F.coalesce("by_rule.verdict", by_model).alias("verdict"))
