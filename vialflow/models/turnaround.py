"""Predict lab report turnaround time at the point of sample collection."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    min_by,
    struct,
    when,
)

from vialflow.functions.clock import HOUR_SECONDS
from vialflow.functions.rules import STAGE_COLLECTED, STAGE_REPORTED
from vialflow.models.store import load_model, save_model
from vialflow.operators.joins import union_all
from vialflow.plans.changes import is_delete
from vialflow.sources.tables import Source, open_tables
from vialflow.storage import materialize

# Prior for the turnaround time, predicted when there are no reports to train on.
DEFAULT_HOURS = 12

_FEATURE_COLUMNS = ["lab_id", "city_id", "part_of_day"]


def train_turnaround_model(
    spark: SparkSession, source: Source, model_folder: str, before: date
) -> None:
    """Train on the reports submitted earlier than `before`.

    Lab, city and time of day each have a multiplicative effect. Fitting on a log scale estimates
    the typical time rather than the mean, which a few lost samples would inflate. The ridge
    penalty shrinks labs with few reports towards the others.
    """
    has_label = (col("reported_at").cast("date") < before) & col(
        "actual_hours"
    ).isNotNull()
    training_df = (
        _load_first_collections(spark, source)
        .filter(has_label)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(avg(log1p("actual_hours")).alias("label"), count("*").alias("weight"))
    )
    prior = spark.sql(f"SELECT log1p({DEFAULT_HOURS}) AS label, 1 AS weight")
    training_df = materialize(union_all([training_df, prior]), "examples")
    total_weight = training_df.agg(F.sum("weight")).first()[0]
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=2**14,
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=1 / total_weight,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    save_model(
        spark, Pipeline(stages=[hasher, regression]).fit(training_df), model_folder
    )


def predict_turnaround(
    spark: SparkSession, source: Source, model_folder: str, since: date
) -> DataFrame:
    """Return predicted and actual turnaround hours for samples collected on or after `since`."""
    samples = _load_first_collections(spark, source).filter(
        col("collected_at").cast("date") >= since
    )
    predicted_hours = greatest(expm1("prediction"), lit(0.0)).alias("predicted_hours")
    scored = load_model(spark, model_folder).transform(samples)
    return scored.select(
        "id", "lab_id", "collected_at", "actual_hours", predicted_hours
    )


def _load_first_collections(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking as of its first collection, with the timestamp of its first report."""
    stage = col("booking_tracking_id")
    change_id = col("change_id")
    collection = struct(col("changed_at").alias("collected_at"), "lab_id", "city_id")
    seconds = (
        (col("reported_at") - col("collected_at")).cast("decimal(24,6)").cast("double")
    )
    return (
        open_tables(spark, source)["booking_changes"]
        .filter(~is_delete() & stage.isin(STAGE_COLLECTED, STAGE_REPORTED))
        .groupBy("id")
        .agg(
            min_by(collection, when(stage == STAGE_COLLECTED, change_id)).alias(
                "collection"
            ),
            min_by("changed_at", when(stage == STAGE_REPORTED, change_id)).alias(
                "reported_at"
            ),
        )
        .filter(col("collection").isNotNull())
        .select("id", "collection.*", "reported_at")
        .withColumn("actual_hours", when(seconds >= 0, seconds / HOUR_SECONDS))
        .withColumn("part_of_day", floor(hour("collected_at") / 6))
    )
