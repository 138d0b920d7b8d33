"""Model presets that train on data up to a cutoff date and predict for the period after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vialflow.models import (
    cancellation,
    demand,
    propensity,
    recommendations,
    segments,
    turnaround,
)
from vialflow.presets import RUN_DATE
from vialflow.storage import new_scratch_path


def cancellation_risk(spark: SparkSession, folder: str) -> DataFrame:
    model_path = new_scratch_path(spark, "model")
    cutoff = date(2025, 1, 1)
    cancellation.train_cancellation_model(spark, folder, model_path, before=cutoff)
    return cancellation.predict_cancellation_risk(
        spark, folder, model_path, since=cutoff
    )


def turnaround_prediction(spark: SparkSession, folder: str) -> DataFrame:
    model_path = new_scratch_path(spark, "model")
    cutoff = date(2025, 2, 21)
    turnaround.train_turnaround_model(spark, folder, model_path, before=cutoff)
    return turnaround.predict_turnaround(spark, folder, model_path, since=cutoff)


def repeat_propensity(spark: SparkSession, folder: str) -> DataFrame:
    model_path = new_scratch_path(spark, "model")
    cutoff = date(2024, 12, 1)
    propensity.train_propensity_model(spark, folder, model_path, before=cutoff)
    return propensity.predict_repeat_propensity(spark, folder, model_path, on=cutoff)


def recommended_tests(spark: SparkSession, folder: str) -> DataFrame:
    model_path = new_scratch_path(spark, "model")
    return recommendations.recommend_tests(
        spark, folder, model_path, before=date(2025, 1, 1)
    )


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand.forecast_demand(spark, folder, first_day=date(2025, 2, 1))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_customers(spark, folder, RUN_DATE)
