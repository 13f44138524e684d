"""Models beat their baselines on held-out seasons; streams survive restarts."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.sql import functions as F

from pitwall.layers import Layers
from pitwall.operators.versions import valid_results, with_season
from pitwall.plans import models
from pitwall.plans.laps import distinct_laps
from pitwall.sources import Feeds, schemas
from pitwall.streaming import jobs as streams

C = F.col


def test_finish_and_podium_models_beat_baselines(spark, sf001):
    f = Feeds(spark, sf001)
    v = with_season(valid_results(f.results), f.races)
    last = v.select(F.max("season")).first()[0]
    test = v.where(C("season") == last)
    n = test.groupBy(C("raceId").alias("_r")).agg(F.count("*").alias("n"))
    t = test.join(n, C("raceId") == C("_r"))
    pred = models.finish_order_predictions(f.results, f.races, f.qualifying)
    j = t.join(pred, C("resultId") == C("result_id"))
    assert j.count() == test.count()
    grid = F.when(C("grid") > 0, C("grid")).otherwise(C("n"))
    mae = j.select(F.avg(F.abs(C("predicted_order") - C("positionOrder")))).first()[0]
    base = j.select(F.avg(F.abs(grid - C("positionOrder")))).first()[0]
    assert mae <= base
    label = F.coalesce(C("position").between(1, 3), F.lit(False)).cast("double")
    rate = v.where(C("season") < last).select(F.avg(label)).first()[0]
    p = test.join(models.podium_probabilities(f.results, f.races, f.qualifying), C("resultId") == C("result_id"))
    assert p.where((C("p_podium") < 0) | (C("p_podium") > 1)).count() == 0
    assert p.select(F.avg((C("p_podium") - label) ** 2)).first()[0] < p.select(F.avg((F.lit(rate) - label) ** 2)).first()[0]


def test_lap_model_beats_circuit_median(spark, sf001):
    f = Feeds(spark, sf001)
    d = distinct_laps(f.lap_times).where(C("milliseconds").isNotNull()).join(
        f.races.select(C("raceId").alias("_r"), "circuitId", C("year").alias("season")), C("raceId") == C("_r")
    )
    last = d.select(F.max("season")).first()[0]
    train, test = d.where(C("season") < last), d.where(C("season") == last)
    med = train.groupBy(C("circuitId").alias("_c")).agg(F.median("milliseconds").alias("m"))
    overall = train.select(F.median("milliseconds")).first()[0]
    pred = models.lap_time_predictions(f.lap_times, f.races).withColumnRenamed("lap", "p_lap")
    assert pred.count() == test.count()
    # The placeholder driver repeats (race, driver, lap); its predictions are equal per key.
    pred = pred.distinct()
    j = test.join(med, C("circuitId") == C("_c"), "left").join(
        pred, (C("raceId") == C("race_id")) & (C("driverId") == C("driver_id")) & (C("lap") == C("p_lap"))
    )
    assert j.count() == test.count()
    rmse = j.select(F.sqrt(F.avg((C("predicted_ms") - C("milliseconds")) ** 2))).first()[0]
    base = j.select(F.sqrt(F.avg((F.coalesce(C("m"), F.lit(overall)) - C("milliseconds")) ** 2))).first()[0]
    assert rmse < base


def test_lap_model_reads_its_stored_laps_only(spark, sf0001):
    f = Feeds(spark, sf0001)
    read = models.lap_time_predictions(f.lap_times, f.races).inputFiles()
    assert read and not [path for path in read if "lap_times" in path]


def test_lap_stream_restarts_without_loss_or_doubles(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="pitwall-stream-")
    laps = spark.read.parquet(f"{sf0001}/lap_times.parquet")
    first, second = laps.randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(f"{landing}/lap_times/part1")
    layers = Layers.under(f"{landing}/lake")
    paths = streams.StreamPaths(layers, "restart_case")

    def run():
        src = streams.stream_feed(spark, f"{landing}/lap_times/*", schemas.LAP_TIMES)
        out = streams.ingest_lap_stream(src, "test label")
        streams.run_until_caught_up(
            out.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).option("path", paths.output)
        )

    run()
    run()  # a restart with no new files adds nothing
    assert spark.read.parquet(paths.output).count() == first.count()
    second.write.parquet(f"{landing}/lap_times/part2")
    run()
    assert spark.read.parquet(paths.output).count() == laps.count()
    shutil.rmtree(landing)


def test_streams_follow_corrections_in_later_batches(spark, sf0001):
    root = tempfile.mkdtemp(prefix="pitwall-corrections-")
    f = Feeds(spark, sf0001)
    # Made-up corrections: some results are delivered again with other points, some laps late.
    again = f.results.where("resultId % 3 = 0").withColumn("points", F.lit(7.5).cast("float")).withColumn("file_date", F.date_add("file_date", 900))
    batches = {"results": [f.results, again.distinct()], "lap_times": [f.lap_times.where("lap % 2 = 0"), f.lap_times.where("lap % 2 = 1")]}
    jobs = [streams.stream_results_upsert, streams.stream_live_standings, streams.stream_live_race_positions, streams.stream_race_fastest_lap]
    for folder, parts in ((f"{root}/twice", [0, 1]), (f"{root}/once", [None])):
        f.races.write.parquet(f"{folder}/races.parquet")
        for part in parts:
            for feed, rows in batches.items():
                for df in rows if part is None else [rows[part]]:
                    df.write.mode("append").parquet(f"{folder}/{feed}.parquet")
            for job in jobs:
                job(spark, folder)
    for job in jobs:
        twice, once = (job(spark, f"{root}/{name}") for name in ("twice", "once"))
        assert not once.isEmpty()
        assert twice.exceptAll(once).isEmpty() and once.exceptAll(twice).isEmpty(), job.__name__


def test_quarantine_without_rejected_laps_is_empty(spark, sf0001):
    root = tempfile.mkdtemp(prefix="pitwall-clean-")
    f = Feeds(spark, sf0001)
    f.races.write.parquet(f"{root}/races.parquet")
    clean = streams.lap_quarantine_split(f.lap_times, f.races).where("reason is null").drop("reason")
    clean.write.parquet(f"{root}/lap_times.parquet")
    assert streams.stream_lap_quarantine(spark, root).collect() == []
