"""Models over the monitoring data: site clustering, spoilage risk, short-term forecasts.

Training uses Spark ML estimators on small, aggregated feature tables (one
row per site or per inspection); features themselves are computed with the
distributed operators above.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrotherm.functions.rules import is_alert
from hygrotherm.functions.timeparse import floor_time
from hygrotherm.operators.climate import minute_climate
from hygrotherm.operators.curation import is_possible
from hygrotherm.session import materialize

PROFILE_FEATURES = [
    "mean_temperature", "std_temperature", "mean_humidity", "std_humidity", "alert_share", "missing_share",
]


def site_climate_profiles(statuses: DataFrame) -> DataFrame:
    """Per site: level and spread of hourly average temperature and humidity, alert and missing shares."""
    hourly = statuses.where(F.col("site_id").isNotNull()).groupBy(
        "site_id", floor_time(F.col("window_start"), 3600).alias("hour")
    ).agg(
        F.avg("temperature_avg").alias("t"), F.avg("humidity_avg").alias("h"),
        F.count(F.lit(1)).alias("n"), F.count_if(is_alert(F.col("status"))).alias("alerts"),
        F.count_if(F.col("temperature_avg").isNull() | F.col("humidity_avg").isNull()).alias("missing"),
    )
    prof = hourly.groupBy("site_id").agg(
        F.avg("t").alias("mean_temperature"), F.stddev_pop("t").alias("std_temperature"),
        F.avg("h").alias("mean_humidity"), F.stddev_pop("h").alias("std_humidity"),
        (F.sum("alerts") / F.sum("n")).alias("alert_share"),
        (F.sum("missing") / F.sum("n")).alias("missing_share"),
    )
    return prof


def kmeans_site_profiles(statuses: DataFrame, sites: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster the registered sites by climate profile with k-means on standardised features.

    A feature that a site lacks takes the mean of the other sites.  The
    profiles, one row per site, are computed once for all fitting passes.
    """
    prof = materialize(site_climate_profiles(statuses.join(sites.select("site_id").distinct(), "site_id", "left_semi")))
    means = prof.agg(*[F.avg(c).alias(c) for c in PROFILE_FEATURES]).first().asDict()
    prof = prof.fillna({c: 0.0 if means[c] is None else means[c] for c in PROFILE_FEATURES})
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, km]).fit(prof)
    out = model.transform(prof)
    return out.select("site_id", F.col("cluster").cast("int").alias("cluster"), *PROFILE_FEATURES)


CHECK_FEATURES = ["window_count", "alert_windows", "critical_windows", "max_temperature_avg", "max_humidity_avg"]


def spoilage_risk_model(conditions: DataFrame, sites: DataFrame, seed: int = 11) -> DataFrame:
    """Logistic-regression spoilage risk of every inspection from its site's prior-hour conditions.

    Trained on inspections with a decided outcome; every inspection, pending
    ones included, is scored.  Missing maxima (no windows) are filled with 0
    and flagged by ``window_count``.
    """
    data = conditions.join(sites.select("site_id", "goods_class"), "site_id", "left").fillna(
        0.0, subset=["max_temperature_avg", "max_humidity_avg"]
    ).fillna("unknown", subset=["goods_class"])
    data = data.withColumn("label", F.col("spoiled").cast("double"))
    for c in CHECK_FEATURES:
        data = data.withColumn(c, F.col(c).cast("double"))
    data = materialize(data)  # every fitting pass reads it
    stages = [
        StringIndexer(inputCol="goods_class", outputCol="goods_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["goods_idx"], outputCols=["goods_vec"]),
        VectorAssembler(inputCols=CHECK_FEATURES + ["goods_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(data.where(F.col("label").isNotNull()))
    scored = model.transform(data)
    return scored.select(
        "check_id", "site_id", "spoiled",
        vector_to_array(F.col("probability"))[1].alias("spoil_probability"),
        (F.col("prediction") > 0.5).alias("predicted_spoiled"),
    )


def condition_forecast(avgs: DataFrame, history_s: int = 3600, horizon_s: int = 3600) -> DataFrame:
    """Next-hour average per site and metric from a linear trend over its last hour of windows.

    A least-squares line (Spark's regr_slope / regr_intercept aggregates) is
    fitted to each site's window averages over its final ``history_s``; the
    forecast is the line's mean over the following ``horizon_s``.  Sites with
    a single window get a flat forecast.
    """
    a = avgs.where(F.col("avg_value").isNotNull() & F.col("site_id").isNotNull())
    last = a.groupBy("metric", "site_id").agg(F.max("window_start").alias("last_start"))
    x = (F.unix_micros(F.col("window_start")) - F.unix_micros(F.col("last_start"))) / F.lit(1e6 * 3600)
    recent = a.join(last, ["metric", "site_id"]).where(
        F.unix_micros(F.col("window_start")) > F.unix_micros(F.col("last_start")) - F.lit(history_s * 1_000_000)
    ).withColumn("x", x)
    fit = recent.groupBy("metric", "site_id", "last_start").agg(
        F.regr_slope("avg_value", "x").alias("slope"), F.regr_intercept("avg_value", "x").alias("intercept"),
        F.avg("avg_value").alias("level"), F.count(F.lit(1)).alias("fit_windows"),
    )
    mid_h = horizon_s / 2 / 3600.0
    forecast = F.when(F.col("slope").isNull(), F.col("level")).otherwise(F.col("intercept") + F.col("slope") * F.lit(mid_h))
    return fit.select(
        "metric", "site_id",
        F.col("last_start").alias("last_window_start"),
        F.col("last_start").alias("forecast_from"),
        (F.col("last_start") + F.make_dt_interval(secs=F.lit(horizon_s))).alias("forecast_to"),
        F.round(forecast, 2).alias("forecast_avg"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope_per_hour"),
        "fit_windows",
    )


HOUR_FEATURES = [
    f"{how}_{metric}" for metric in ("temperature", "humidity") for how in ("mean", "lowest", "highest", "spread", "minutes")
]


def climate_before(checks: DataFrame, readings: DataFrame) -> DataFrame:
    """``checks(release_id, site_id, checked_at, ...)`` with their site's climate in the hour before.

    Only the 59 whole minutes inside that hour count, so no reading taken
    after the check does.  Readings are averaged per minute first: a check
    meets as many rows at a busy site as at any other.  Features of a metric
    without readings are 0.
    """
    minute = F.expr("interval 1 minute")
    last = F.date_trunc("minute", "checked_at") - minute
    usable = readings.where(F.col("event_ts").isNotNull() & is_possible())
    hour = checks.select("release_id", "site_id", F.explode(F.sequence(last - minute * 58, last, minute)).alias("minute_start"))
    measures = []
    for m in ("temperature", "humidity"):
        summary = (F.avg(m), F.min(m), F.max(m), F.stddev_pop(m), F.count(m).cast("double"))
        measures += [F.coalesce(v, F.lit(0.0)) for v in summary]
    found = hour.join(minute_climate(usable), ["site_id", "minute_start"], "left").groupBy("release_id").agg(
        *[v.alias(name) for v, name in zip(measures, HOUR_FEATURES, strict=True)]
    )
    return checks.join(found, "release_id")


def with_earlier_share(rows: DataFrame, time: str, key: str, part: int, whole: int) -> DataFrame:
    """``rows`` with ``earlier``: whether a row is among the first ``part`` of ``whole`` by time, then key (rounded down).

    Rows are counted per minute, and only those of the minute where the share
    ends are put in order.
    """
    minute, micros = floor_time(F.col(time), 60), F.unix_micros(time)
    so_far = Window.orderBy("minute")
    counts = rows.groupBy(minute.alias("minute")).agg(F.count("*").alias("n")).withColumn("upto", F.sum("n").over(so_far))
    wanted = rows.count() * part // whole
    end = counts.where((F.col("upto") >= wanted) & (F.col("upto") - F.col("n") < wanted)).first()
    if end is None:
        return rows.withColumn("earlier", F.lit(False))
    place = F.row_number().over(Window.orderBy("at", key))
    inside = rows.where(minute == F.lit(end["minute"])).select(micros.alias("at"), key).withColumn("place", place)
    at, last_key, _ = inside.where(F.col("place") == wanted - end["upto"] + end["n"]).first()
    return rows.withColumn("earlier", (micros < at) | ((micros == at) & (F.col(key) <= last_key)))


def spoilage_holdout(checks: DataFrame, readings: DataFrame, sites: DataFrame, part: int = 7, whole: int = 10, seed: int = 5) -> DataFrame:
    """Spoilage probabilities of later release checks from a model of earlier ones.

    The first ``part`` of ``whole`` decided checks, by time, train a random
    forest on the site's registry row and its climate in the hour before; the
    others are returned with ``spoiled_probability``.  When the earlier checks
    have fewer than two outcomes, it is their share of spoiled goods, or one
    half without any.
    """
    decided = checks.where("spoiled is not null").select("release_id", "site_id", "checked_at", "spoiled")
    registry = sites.select("site_id", "goods_class", F.coalesce("band_profile", F.lit("standard")).alias("profile"))
    rows = climate_before(with_earlier_share(decided, "checked_at", "release_id", part, whole), readings)
    rows = materialize(rows.join(registry, "site_id", "left").fillna("unknown", ["goods_class", "profile"]))
    # A fixed order makes the forest's random choices repeatable.
    train = rows.where("earlier").withColumn("label", F.col("spoiled").cast("double"))
    train = materialize(train.repartition(32, "release_id").sortWithinPartitions("release_id"))
    held_out = rows.where("not earlier")
    outcomes = train.agg(F.avg("label"), F.count_distinct("label")).first()
    if outcomes[1] < 2:
        scored = held_out.withColumn("spoiled_probability", F.lit(0.5 if outcomes[0] is None else outcomes[0]))
    else:
        stages = [
            StringIndexer(inputCols=["goods_class", "profile"], outputCols=["goods", "bands"], handleInvalid="keep", stringOrderType="alphabetAsc"),
            VectorAssembler(inputCols=[*HOUR_FEATURES, "goods", "bands"], outputCol="features"),
            RandomForestClassifier(numTrees=60, maxDepth=7, seed=seed),
        ]
        scored = Pipeline(stages=stages).fit(train).transform(held_out)
        scored = scored.withColumn("spoiled_probability", vector_to_array("probability")[1])
    return scored.select("release_id", "site_id", "checked_at", "spoiled", "spoiled_probability")


def holdout_quality(scored: DataFrame) -> DataFrame:
    """One row: held-out ``checks``, ``ordered_pairs`` and ``accuracy``.

    ``ordered_pairs`` is the share of pairs of a spoiled and an unspoiled check
    in which the spoiled one has the higher probability, equal ones counting
    half; this is the area under the ROC curve, which Spark sums up in one sorted pass.
    """
    scored = scored.withColumn("label", F.col("spoiled").cast("double"))
    area = BinaryClassificationEvaluator(rawPredictionCol="spoiled_probability", numBins=0).evaluate(scored)
    right = (F.col("spoiled_probability") >= 0.5) == F.col("spoiled")
    return scored.agg(F.count("*").alias("checks"), F.lit(area).alias("ordered_pairs"), F.avg(right.cast("double")).alias("accuracy"))
