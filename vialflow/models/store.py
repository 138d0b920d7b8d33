"""Model persistence. Models are versioned datasets, so retraining never affects a scoring run."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from vialflow.sinks.dataset import Dataset


def save_model(spark: SparkSession, model: PipelineModel, model_folder: str) -> None:
    with Dataset(spark, model_folder).publish() as draft:
        model.save(draft.add("model", StructType()))


def load_model(spark: SparkSession, model_folder: str) -> PipelineModel:
    return PipelineModel.load(Dataset(spark, model_folder).current().path("model"))
