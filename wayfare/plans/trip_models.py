"""Models fitted on trips: linear fits, zone ranking, predictors, segments.

The two linear fits are closed-form least squares from one aggregate pass
(:mod:`wayfare.operators.regression`). The zone ranking is PageRank over
the trip graph aggregated to (pickup zone, dropoff zone) edges. The
predictor, the classifier and the segmentation use Spark ML estimators,
which train on distributed partial statistics; each returns an evaluation
on held-out trips so its quality can be tracked from run to run.

A hash of the row sends about 80 % to training and the rest
to evaluation, so repeats of a row stay on one side and reruns split alike.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.time import PICKUP, duration_minutes
from wayfare.operators.enrich import lookup
from wayfare.operators.graph import pagerank
from wayfare.operators.regression import fit_two_regressors
from wayfare.plans import inputs
from wayfare.plans.borough_reports import BOROUGH
from wayfare.workspace import work_dir

HOLDOUT_PERCENT = 20


def train_test(df: DataFrame, percent: int = HOLDOUT_PERCENT) -> tuple[DataFrame, DataFrame]:
    """All rows of ``df`` split by their hash into training and evaluation sets."""
    held_out = F.pmod(F.xxhash64(*df.columns), F.lit(100)) < percent
    return df.where(~held_out), df.where(held_out)


def tip_linear_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares tip ~ distance + passengers over plausible tip rows."""
    trips = inputs.trips(spark, source_dir).where(
        (F.col("tip_amount") >= 0) & (F.col("trip_distance") > 0) & F.col("passenger_count").isNotNull()
    )
    return fit_two_regressors(
        trips,
        F.col("tip_amount"),
        F.col("trip_distance"),
        F.col("passenger_count").cast("double"),
        ("intercept", "distance_coef", "passenger_coef"),
    )


def fare_linear_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares total ~ distance + duration over plausible trips."""
    d = duration_minutes()
    trips = (
        inputs.trips(spark, source_dir)
        .select("trip_distance", "total_amount", d.alias("minutes"))
        .where(
            (F.col("trip_distance") > 0)
            & (F.col("trip_distance") <= 100)
            & (F.col("minutes") > 0)
            & (F.col("minutes") <= 180)
            & (F.col("total_amount") > 0)
        )
    )
    return fit_two_regressors(
        trips,
        F.col("total_amount"),
        F.col("trip_distance"),
        F.col("minutes"),
        ("intercept", "per_mile", "per_minute"),
    )


def zone_route_rank(spark: SparkSession, source_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of zones in the graph of trips between them."""
    edges = inputs.trips(spark, source_dir).groupBy(
        F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"))
    ranks = pagerank(edges, damping=damping, node_col="zone_id", rank_col="rank")
    return ranks.select(F.col("zone_id").cast("int").alias("zone_id"), "rank").orderBy(F.desc("rank"), "zone_id")


def _log_scaled(value: str):
    """Log scale that keeps the sign; a missing value counts as zero."""
    known = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    return F.signum(known) * F.log1p(F.abs(known))


def trip_duration_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict trip minutes from zones, hour, weekday and distance.

    A linear model over one-hot zones, hour and weekday, distance and its
    logarithm, fitted on 80 % of the trips with a duration from 0 to 3 hours and
    a distance up to 100 miles; meter faults would bend the fit. Returns one row
    of metrics over all such trips held out: rows, RMSE, MAE, R^2, and the RMSE
    of always predicting the training mean. ``other_mae`` is the error over the
    held-out trips outside these ranges.
    """
    trips = inputs.trips(spark, source_dir).select(
        "PULocationID",
        "DOLocationID",
        "trip_distance",
        F.hour(PICKUP).alias("pickup_hour"),
        F.dayofweek(PICKUP).alias("day_of_week"),
        duration_minutes().alias("minutes"),
    ).where("minutes is not null")
    usual = F.col("trip_distance").between(0, 100) & F.col("minutes").between(0, 180)
    train, test = train_test(trips.withColumns({"l_distance": _log_scaled("trip_distance"), "usual": usual}))
    train = train.where("usual")
    cats = ["PULocationID", "DOLocationID", "pickup_hour", "day_of_week"]
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=cats, outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["trip_distance", "l_distance"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="minutes", solver="normal", regParam=1e-3),
        ]
    )
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    model = pipeline.fit(train)
    train_stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("minutes").alias("mean")).first()
    scored = model.transform(test)
    train.unpersist()
    err = F.when(F.col("usual"), F.col("prediction") - F.col("minutes"))
    base_err = F.when(F.col("usual"), F.lit(train_stats["mean"]) - F.col("minutes"))
    other_err = F.when(~F.col("usual"), F.abs(F.col("prediction") - F.col("minutes")))
    return scored.agg(
        F.lit("linear_onehot").alias("model"),
        F.lit(train_stats["n"]).cast("long").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.sum(err * err) / F.sum(base_err * base_err)).alias("r2"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse"),
        F.avg(other_err).alias("other_mae"),
    )


def tip_given_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict whether a card-paid trip is tipped.

    Logistic regression on distance, party size, one-hot pickup hour and
    pickup borough (unknown boroughs get their own level), trained on about
    80 % of card trips; an unknown party size is a feature of its own. Returns one row of held-out
    metrics: area under the ROC curve, accuracy at 0.5, the accuracy of
    always predicting the majority class, and the share of tipped trips
    (when nearly every card trip is tipped, the features carry little
    signal and the AUC stays near 0.5).
    """
    trips = inputs.trips(spark, source_dir).where("payment_type = 1")
    trips = lookup(trips, inputs.zones(spark, source_dir), "LocationID", {"pickup": "PULocationID"}, BOROUGH)
    rows = trips.select(
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.coalesce(F.col("passenger_count").cast("double"), F.lit(0.0)).alias("passenger_count"),
        F.col("passenger_count").isNull().cast("double").alias("party_unknown"),
        F.coalesce(F.hour(PICKUP), F.lit(24)).alias("pickup_hour"),
        F.coalesce("pickup_borough", F.lit("(none)")).alias("pickup_borough"),
        (F.col("tip_amount") > 0).cast("double").alias("label"),
        F.col("PULocationID"),
        F.col("DOLocationID"),
        F.col(PICKUP),
        F.col("tip_amount"),
    )
    train, test = train_test(rows)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="pickup_borough", outputCol="borough_idx", handleInvalid="keep"),
            OneHotEncoder(
                inputCols=["pickup_hour", "borough_idx"], outputCols=["hour_vec", "borough_vec"], handleInvalid="keep"
            ),
            VectorAssembler(
                inputCols=["trip_distance", "passenger_count", "party_unknown", "hour_vec", "borough_vec"], outputCol="features"
            ),
            # Features are standardised inside the fit (standardization=True).
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
        ]
    )
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    model = pipeline.fit(train)
    train_rate = train.agg(F.avg("label")).first()[0] or 0.0
    train.unpersist()
    scored = model.transform(test).select("label", "prediction", "rawPrediction").persist(StorageLevel.MEMORY_AND_DISK)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    majority = 1.0 if train_rate >= 0.5 else 0.0
    return scored.agg(
        F.lit("logistic").alias("model"),
        F.count(F.lit(1)).alias("test_rows"),
        F.lit(auc).alias("auc"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.lit(majority) == F.col("label")).cast("double")).alias("majority_accuracy"),
        F.avg("label").alias("tipped_share"),
    )


def trip_segments_clustering(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Segment all trips by distance, duration and total amount.

    k-means on standardised log-scaled features (k-means|| start), fitted on
    every trip, meter faults and refunds included. Returns one row per segment,
    numbered by ascending mean distance, with its size, share and means.
    """
    work_dir(spark)
    trips = inputs.trips(spark, source_dir).withColumn("minutes", duration_minutes())
    feats = trips.select(
        "trip_distance",
        "minutes",
        "total_amount",
        _log_scaled("trip_distance").alias("l_distance"),
        _log_scaled("minutes").alias("l_minutes"),
        _log_scaled("total_amount").alias("l_total"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["l_distance", "l_minutes", "l_total"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
        ]
    )
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    model = pipeline.fit(feats)
    assigned = model.transform(feats)
    summary = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("minutes").alias("avg_minutes"),
        F.avg("total_amount").alias("avg_total"),
    )
    # At most k rows: the unpartitioned windows are over the segment summary only.
    everything = Window.partitionBy()
    result = summary.select(
        (F.row_number().over(Window.orderBy("avg_distance", "cluster")) - 1).alias("segment"),
        "trips",
        (F.col("trips") / F.sum("trips").over(everything)).alias("share"),
        "avg_distance",
        "avg_minutes",
        "avg_total",
    ).orderBy("segment")
    # The k summary rows are kept so the cached features can be released.
    result = result.checkpoint()
    feats.unpersist()
    return result
