"""Training and scoring for a persisted binary logistic regression on numeric features."""

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from vialflow.functions.numbers import or_zero
from vialflow.models.store import load_model, save_model
from vialflow.storage import materialize


def train_classifier(
    examples: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
    model_folder: str,
) -> None:
    """Fit a logistic regression for the boolean column `label_col`, and publish the model."""
    weighted_examples = (
        examples.select(
            *_to_numeric_features(features),
            col(label_col).cast("double").alias("label")
        )
        .groupBy(*features, "label")
        .agg(count("*").alias("weight"))
    )
    # Add one all-zero example per class so the fit is defined even if a class is missing.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *[lit(0.0) for _ in features], col("id").cast("double"), lit(1)
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(
        materialize(weighted_examples.union(prior), "examples")
    )
    save_model(examples.sparkSession, model, model_folder)


def with_probability(
    df: DataFrame, features: Mapping[str, Column], output_col: str, model_folder: str
) -> DataFrame:
    """Add the saved model's predicted probability as `output_col`. Null features count as 0."""
    model = load_model(df.sparkSession, model_folder)
    scored = model.transform(df.select("*", *_to_numeric_features(features)))
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def _to_numeric_features(features: Mapping[str, Column]) -> list[Column]:
    return [
        or_zero(value.cast("double")).alias(name) for name, value in features.items()
    ]
