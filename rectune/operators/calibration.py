"""Scores to probabilities: isotonic regression of ratings on predictions, with ``pyspark.ml``."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_curve(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing function of ``prediction`` with the least squared error to ``rating``; None without rows.

    Equal predictions become one row that weighs as many, which also shrinks the input.
    """
    points = scored.groupBy("prediction").agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).cast("double").alias("weight"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="prediction", labelCol="rating", weightCol="weight", predictionCol="probability").fit(points)


def with_probability(scored: DataFrame, curve: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``probability``, read off the curve; null without one."""
    return curve.transform(scored) if curve else scored.withColumn("probability", F.lit(None).cast("double"))


def curve_corners(spark: SparkSession, curve: IsotonicRegressionModel | None) -> DataFrame:
    """The corners of a curve, ``prediction`` and ``probability``, with straight lines between them and level ends."""
    corners = zip(curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist()) if curve else []
    return spark.createDataFrame(list(corners), "prediction double, probability double")
