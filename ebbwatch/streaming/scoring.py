"""Streaming inference on feature rows with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ebbwatch.ml.model import InactivityModel
from ebbwatch.ml.scoring import SCORES_SCHEMA, DECISION_THRESHOLD
from ebbwatch.streaming.base import CheckpointedStream


class ScoringStream(CheckpointedStream):
    """Appends one score per eligible row. The file sink's commit log prevents duplicate batches."""

    def __init__(
        self,
        features: DataFrame,
        model_folder: str,
        folder: str,
        threshold: float = DECISION_THRESHOLD,
    ) -> None:
        model = InactivityModel.load(features.sparkSession, model_folder)
        super().__init__(model.score(features, threshold), folder)
        self.path = f"{folder}/scores"

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCORES_SCHEMA).parquet(self.path)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option("path", self.path)
