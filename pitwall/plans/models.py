"""Learned models and graph analytics over results, qualifying and lap times.

Features are built with DataFrame joins and aggregates; training uses Spark MLlib
estimators, which fit on partitioned data (tree statistics and gradient sums are
aggregated across tasks), or plain distributed aggregates, so nothing but the fitted
parameters reaches the driver. Every model trains on seasons before the latest one and scores
the latest season, using only what is known before a race starts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.graph import connected_components
from pitwall.operators.versions import valid_results, with_season
from pitwall.plans.laps import distinct_laps, timed
from pitwall.session import cut_lineage, discard
from pitwall.sources import Feeds

C = F.col


# Pre-race features of results -----------------------------------------------------------


def pre_race_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Valid results with features known before the start.

    * entries: cars entered in the race; grid_filled: start slot, with a pit-lane
      start (0) or a missing slot counted as starting last;
    * quali_filled: best qualifying place of the car (last when it has none);
    * prior_finish / prior_podium_rate: the driver's mean finishing share and podium
      rate over earlier seasons only (neutral values for newcomers).
    """
    v = with_season(valid_results(results), races)
    entries = v.groupBy(C("raceId").alias("_race")).agg(F.count("*").alias("entries"))
    q = qualifying.groupBy(C("raceId").alias("_qrace"), C("driverId").alias("_qdriver")).agg(
        F.min("position").alias("quali_pos")
    )
    base = v.join(entries, v["raceId"] == entries["_race"]).join(
        q, (v["raceId"] == q["_qrace"]) & (v["driverId"] == q["_qdriver"]), "left"
    )
    grid_filled = F.when((C("grid") > 0), C("grid")).otherwise(C("entries")).cast("double")
    base = base.select(
        "resultId", "raceId", "driverId", "season", "positionOrder", "position", "entries",
        grid_filled.alias("grid_filled"),
        F.coalesce(C("quali_pos"), C("entries")).cast("double").alias("quali_filled"),
    )
    per_season = base.groupBy(C("driverId").alias("_d"), C("season").alias("_s")).agg(
        F.sum(C("positionOrder") / C("entries")).alias("_finish_sum"),
        F.sum(C("position").between(1, 3).cast("int")).alias("_podiums"),
        F.count("*").alias("_n"),
    )
    # History of each driver strictly before each season (joined on the driver only).
    prior = base.select(C("driverId").alias("_pd"), C("season").alias("_ps")).distinct()
    hist = (
        prior.join(per_season, (prior["_pd"] == per_season["_d"]) & (per_season["_s"] < prior["_ps"]), "left")
        .groupBy("_pd", "_ps")
        .agg(
            (F.sum("_finish_sum") / F.sum("_n")).alias("prior_finish"),
            (F.sum("_podiums") / F.sum("_n")).alias("prior_podium_rate"),
        )
    )
    out = base.join(hist, (base["driverId"] == hist["_pd"]) & (base["season"] == hist["_ps"]), "left")
    return out.select(
        *base.columns,
        F.coalesce(C("prior_finish"), F.lit(0.5)).alias("prior_finish"),
        F.coalesce(C("prior_podium_rate"), F.lit(0.0)).alias("prior_podium_rate"),
        (C("grid_filled") / C("entries")).alias("grid_share"),
    )


RESULT_FEATURES = ["grid_filled", "quali_filled", "entries", "grid_share", "prior_finish", "prior_podium_rate"]


def _split_latest(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest = df.select(F.max("season")).scalar()
    return df.where(C("season") < latest), df.where(C("season") == latest)


def finish_order_predictions(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Predicted finishing order for the latest season from a gradient-boosted tree.

    The trees minimise absolute error, the measure the predictions are scored with.
    """
    # One row per result, read by every boosting round and by scoring: materialise once.
    feats = cut_lineage(pre_race_features(results, races, qualifying))
    train, test = _split_latest(feats)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=RESULT_FEATURES, outputCol="features"),
            GBTRegressor(labelCol="label", lossType="absolute", maxIter=20, maxDepth=4, seed=11),
        ]
    ).fit(train.withColumn("label", C("positionOrder").cast("double")))
    return model.transform(test).select(
        C("resultId").alias("result_id"), C("raceId").alias("race_id"), C("prediction").alias("predicted_order")
    )


def podium_probabilities(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    feats = cut_lineage(
        pre_race_features(results, races, qualifying).withColumn(
            "label", F.coalesce(C("position").between(1, 3), F.lit(False)).cast("double")
        )
    )
    train, test = _split_latest(feats)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=RESULT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(labelCol="label", maxIter=100, regParam=0.001),
        ]
    ).fit(train)
    scored = model.transform(test)
    return scored.select(C("resultId").alias("result_id"), F.element_at(_to_array(C("probability")), 2).alias("p_podium"))


def _to_array(col):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(col)


def lap_time_predictions(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Predicted lap times for the latest season from robust statistics of earlier seasons.

    A lap is predicted as its circuit's median training lap, times a factor for the lap (first or later), for the
    season (that of the last training season) and for the car's driver; a driver's factor counts the more, the more laps it rests on.
    For a circuit never raced in training, the race distance is about the same
    everywhere, so lap time is close to k / (laps in the race): k is the median of
    lap time x race laps over training, and the race's lap count comes from the lap
    numbers recorded (an input, not the lap times being predicted). Medians keep pit-stop and incident laps
    from pulling the fit; they are approximate, so their memory doesn't grow with the laps.
    The counted laps are stored, then stored again with their circuit's median, as every later step reads them.
    """
    middle = lambda value: F.percentile_approx(value, 0.5, 10_000)
    d = with_season(timed(distinct_laps(laps)), races, ["circuitId"]).select("raceId", "driverId", "lap", "milliseconds", "circuitId", "season")
    counted = cut_lineage(d.join(laps.groupBy("raceId").agg(F.max("lap").alias("race_laps")), "raceId"))
    circuit = _split_latest(counted)[0].groupBy("circuitId").agg(middle("milliseconds").alias("circuit_median"))
    d = cut_lineage(counted.join(circuit, "circuitId", "left").withColumn("first", C("lap") == 1))
    discard(counted)
    train, test = _split_latest(d)
    k = train.select(middle(C("milliseconds") * C("race_laps"))).scalar()
    ratios = train.where(C("circuit_median").isNotNull()).withColumn("ratio", C("milliseconds") / C("circuit_median"))
    by_lap = cut_lineage(ratios.groupBy("first").agg(middle("ratio").alias("lap_factor")))
    ratios = ratios.join(by_lap, "first").withColumn("ratio", C("ratio") / C("lap_factor"))
    by_season = ratios.groupBy("season").agg(middle("ratio").alias("factor"))
    season = by_season.select(F.max_by("factor", "season")).scalar()
    own = 1 + (middle("ratio") - 1) * F.count("*") / (F.count("*") + 1000)
    by_driver = ratios.groupBy("driverId").agg(own.alias("driver_factor"))
    found = test.join(by_lap, "first", "left").join(by_driver, "driverId", "left")
    typical = F.coalesce(C("circuit_median").cast("double"), k / C("race_laps"))
    factors = F.coalesce("lap_factor", F.lit(1.0)) * F.coalesce(season, F.lit(1.0)) * F.coalesce("driver_factor", F.lit(1.0))
    return found.select(
        C("raceId").alias("race_id"), C("driverId").alias("driver_id"), "lap", (typical * factors).cast("double").alias("predicted_ms")
    )


def teammate_components(results: DataFrame) -> DataFrame:
    """Connected components of drivers linked by sharing a team in a race.

    Each (race, constructor) group links its drivers to the group's smallest driver
    (a star), which keeps connectivity with one edge per result instead of all pairs.
    """
    v = valid_results(results.select("resultId", "raceId", "driverId", "constructorId", "file_date")).where(
        C("driverId").isNotNull()
    )
    hubs = v.groupBy("raceId", "constructorId").agg(F.min("driverId").alias("hub"))
    edges = v.join(hubs, ["raceId", "constructorId"]).select(C("driverId").alias("src"), C("hub").alias("dst"))
    nodes = v.select(C("driverId").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy(C("component").alias("_comp")).agg(F.count("*").alias("component_size"))
    return comp.join(sizes, comp["component"] == sizes["_comp"]).select(
        C("node").alias("driver_id"), C("component").alias("component_id"), "component_size"
    )


def style_clusters(drivers: DataFrame, results: DataFrame, laps: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """K-means groups of drivers by career profile.

    Profile: pace (mean of race-median lap / race median), consistency (mean relative
    spread of lap times), overtaking (mean places gained from the grid) and
    reliability (share of entries classified). Features are standardised first.
    """
    in_race = timed(distinct_laps(laps)).where(C("raceId").isNotNull())
    in_race = in_race.withColumn("race_median", F.median("milliseconds").over(Window.partitionBy("raceId")))
    per_car = in_race.groupBy("raceId", "driverId").agg(
        F.max("race_median").alias("race_median"),
        F.median("milliseconds").alias("car_median"),
        (F.stddev_samp("milliseconds") / F.avg("milliseconds")).alias("spread"),
    )
    lap_profile = per_car.groupBy("driverId").agg(
        F.avg(C("car_median") / C("race_median")).alias("pace"), F.avg("spread").alias("consistency")
    )
    v = valid_results(results.select("resultId", "driverId", "grid", "position", "file_date"))
    res_profile = v.groupBy(C("driverId").alias("_d")).agg(
        F.avg(F.when(C("grid") > 0, C("grid") - C("position"))).alias("overtaking"),
        F.avg(C("position").isNotNull().cast("double")).alias("reliability"),
    )
    known = drivers.select(C("driverId").alias("_known"))
    prof = lap_profile.join(res_profile, lap_profile["driverId"] == res_profile["_d"]).join(
        known, C("driverId") == C("_known"), "left_semi"
    )
    cols = ["pace", "consistency", "overtaking", "reliability"]
    # One row per driver, read by the scaler, every k-means round and scoring: materialise once.
    prof = cut_lineage(prof.select("driverId", *[F.coalesce(C(c), F.lit(0.0)).alias(c) for c in cols]))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    ).fit(prof)
    return model.transform(prof).select(C("driverId").alias("driver_id"), "cluster", *cols)


# Jobs over a landing folder ------------------------------------------------------------


def finish_position_model(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return finish_order_predictions(f.results, f.races, f.qualifying)


def podium_probability_model(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return podium_probabilities(f.results, f.races, f.qualifying)


def lap_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return lap_time_predictions(f.lap_times, f.races)


def teammate_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return teammate_components(Feeds(spark, source_dir).results)


def driver_style_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return style_clusters(f.drivers, f.results, f.lap_times)


def finishing_order_strengths(results: DataFrame, races: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Driver strengths fitted jointly to every race's finishing order (Plackett-Luce model).

    A finishing order is read as a sequence of choices: the winner is picked from the
    whole field with probability proportional to strength, second place from the rest,
    and so on. Strengths are fitted with minorise-maximise rounds. In each round a driver's
    new strength is (times picked + 1) / (sum, over the stages it took part in, of
    1 / total strength still in the field + 2 / (strength + 1)); the +1 and the last term
    are one won and one lost comparison against a reference driver of strength 1, which
    keeps every strength finite. The field totals are suffix sums in a window over one
    race's entrants; everything else is a per-driver aggregate, so no pair of drivers is
    ever formed. Each round's strengths are checkpointed. Rounds end when no log-strength
    moves by more than ``tolerance``. ``strength`` is the natural log.
    """
    v = valid_results(results.select("resultId", "raceId", "driverId", "positionOrder", "file_date"))
    v = with_season(v, races).where(C("positionOrder").isNotNull() & C("driverId").isNotNull())
    field = Window.partitionBy("raceId")
    staged = v.select(
        "raceId",
        "driverId",
        F.row_number().over(field.orderBy("positionOrder", "resultId")).alias("stage"),
        F.count("*").over(field).alias("entrants"),
    ).where(C("entrants") >= 2)
    staged = cut_lineage(staged)
    picks = staged.groupBy("driverId").agg(
        F.count(F.when(C("stage") < C("entrants"), 1)).alias("picked"), F.count("*").alias("races_rated")
    )
    picks = cut_lineage(picks)
    weights = picks.select("driverId", F.lit(1.0).alias("w"))
    from_stage_on = field.orderBy(C("stage").desc()).rowsBetween(Window.unboundedPreceding, 0)
    up_to_stage = field.orderBy("stage").rowsBetween(Window.unboundedPreceding, 0)
    settled = picks.isEmpty()
    while not settled:
        x = staged.join(weights, "driverId")
        x = x.withColumn("remaining", F.sum("w").over(from_stage_on))
        x = x.withColumn("inv", F.when(C("stage") < C("entrants"), 1.0 / C("remaining")).otherwise(0.0))
        x = x.withColumn("exposure", F.sum("inv").over(up_to_stage))
        denom = x.groupBy("driverId").agg(F.sum("exposure").alias("exposure"), F.max("w").alias("w"))
        updated = denom.join(picks, "driverId").select(
            "driverId", ((C("picked") + 1.0) / (C("exposure") + 2.0 / (C("w") + 1.0))).alias("w"), C("w").alias("before")
        )
        updated = cut_lineage(updated)
        settled = updated.where(F.abs(F.log(C("w") / C("before"))) > tolerance).isEmpty()
        discard(weights)
        weights = updated.drop("before") if settled else updated.select("driverId", "w")
    return weights.join(picks, "driverId").select(
        C("driverId").alias("driver_id"), F.log("w").alias("strength"), "races_rated"
    )


def driver_strength_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return finishing_order_strengths(f.results, f.races)
