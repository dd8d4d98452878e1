"""Estimate a trip's fare from its distance, duration, hour and zones; report held-out accuracy.

The model is a Spark ML pipeline: zones and hour one-hot encoded, distance and
duration as numbers, and a linear regression with Huber loss, which keeps the
absurd fares and distances of the feed from pulling the line (squared loss
would chase them).  Training is distributed: each optimizer step is one pass of
tree-aggregated gradients over the training rows.

Held-out rows are chosen by a hash of the trip id, not by a random draw: the
split is the same on every run and on every recomputation after a lost
executor, and resent copies of a trip can never sit on both sides.  Resent
copies are also collapsed before training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney import schema as S
from hackney.functions import trip_fields as TF
from hackney.operators.trip_copies import reduce_by_trip
from hackney.plans.common import clean_trip_records
from hackney.sources.workspace import checkpoint_root, run_folder

FEATURE_NUMBERS = [S.DISTANCE, "duration_minutes", "duration_unknown"]
FEATURE_CODES = [S.PICKUP_HOUR, S.PICKUP_ZONE, S.DROPOFF_ZONE]
HOLDOUT_PERCENT = 20


def model_rows(clean: DataFrame, max_minutes: float = 240.0) -> DataFrame:
    """One row per trip id with the features and the fare; none is left out.

    A missing zone becomes code 0, its own category.  A duration that is missing, not
    positive or ``max_minutes`` or longer counts as unknown: 0 minutes and a flag.
    """
    minutes = TF.duration_minutes()
    usable = F.coalesce((minutes > 0) & (minutes < max_minutes), F.lit(False))
    features = clean.select(
        S.TRIP_ID,
        F.col(S.FARE).alias("label"),
        F.nanvl(S.DISTANCE, F.lit(0.0)).alias(S.DISTANCE),
        F.when(usable, minutes).otherwise(0.0).alias("duration_minutes"),
        F.when(usable, 0.0).otherwise(1.0).alias("duration_unknown"),
        S.PICKUP_HOUR,
        F.coalesce(F.col(S.PICKUP_ZONE), F.lit(0)).alias(S.PICKUP_ZONE),
        F.coalesce(F.col(S.DROPOFF_ZONE), F.lit(0)).alias(S.DROPOFF_ZONE),
    )
    trips = reduce_by_trip(features, lambda rows: rows.dropDuplicates([S.TRIP_ID]))
    return trips.where(~F.isnan("label"))  # a fare that is not a number cannot be estimated


def holdout_flag(percent: int = HOLDOUT_PERCENT) -> Column:
    """True for the ``percent`` share of trip ids held out, chosen by a hash of the id."""
    return F.pmod(F.xxhash64(S.TRIP_ID), F.lit(100)) < percent


def fare_pipeline() -> Pipeline:
    encoder = OneHotEncoder(
        inputCols=FEATURE_CODES, outputCols=[f"{c}_vec" for c in FEATURE_CODES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=FEATURE_NUMBERS + [f"{c}_vec" for c in FEATURE_CODES], outputCol="features")
    regression = LinearRegression(loss="huber", maxIter=50, regParam=0.0, solver="l-bfgs")
    return Pipeline(stages=[encoder, assembler, regression])


def accuracy(predictions: DataFrame, split: str) -> DataFrame:
    """Rows, RMSE, MAE and R-squared of ``prediction`` against ``label``."""
    err = F.col("prediction") - F.col("label")
    total_squares = F.var_pop("label") * F.count(F.lit(1))
    return predictions.agg(
        F.lit(split).alias("split"),
        F.count(F.lit(1)).alias("trip_count"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.percentile_approx(F.abs(err), 0.5, 10_000).cast("double").alias("median_abs_error"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), total_squares)).alias("r2"),
    )


@dataclass
class FareModel:
    model: PipelineModel
    report: DataFrame


def train_fare_model(clean: DataFrame, model_path: str | None = None, holdout_percent: int = HOLDOUT_PERCENT) -> FareModel:
    """Fit the fare model on the training share and report accuracy on both shares.

    The report also holds a baseline that always predicts the training mean fare,
    so the model's gain on held-out trips is visible.  The model rows are cached
    while the optimizer passes over them and released afterwards; the small
    report is checkpointed.
    """
    checkpoint_root(clean.sparkSession)
    rows = model_rows(clean).withColumn("_holdout", holdout_flag(holdout_percent))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = rows.where(~F.col("_holdout")), rows.where(F.col("_holdout"))
        model = fare_pipeline().fit(train)
        if model_path:
            model.write().overwrite().save(model_path)
        mean_fare = train.agg(F.avg("label")).first()[0]
        baseline = test.withColumn("prediction", F.lit(mean_fare).cast("double"))
        report = (
            accuracy(model.transform(train), "train")
            .unionByName(accuracy(model.transform(test), "test"))
            .unionByName(accuracy(baseline, "test_mean_baseline"))
        ).checkpoint(eager=True)
    finally:
        rows.unpersist()
    return FareModel(model, report)


def run_fare_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'fare_estimate_model')}/model"
    return train_fare_model(clean_trip_records(spark, tables_dir), path).report
