"""Streaming predictions for price requests, with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwright.cars import FEATURE_COLUMNS
from bandwright.operators.requests import answer_requests
from bandwright.sources.models import ModelFolder
from bandwright.sources.stored import BatchTable
from bandwright.streaming.first_deliveries import foreach_deduplicated_batch

_SCHEMA = "request_id bigint, status string, predicted_band string, confidence double, price_range string, model_id bigint"


class PredictionService:
    """Records the prediction or rejection for each request, along with the ID of the model used.

    Each micro-batch is scored with the latest model available when it starts. Retraining can therefore save a new
    model at any time without stopping the stream or mixing two models within a batch.
    """

    COLUMNS = ("request_id", *FEATURE_COLUMNS)

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self._folder = job_dir
        self._answers = BatchTable(spark, f"{job_dir}/answers", _SCHEMA)

    def job(
        self, requests: DataFrame, models: ModelFolder, ranges: DataFrame
    ) -> DataStreamWriter:
        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            [(model_id, model)] = models.newest(1)
            responses = answer_requests(batch_df, model, ranges, confidence=True)
            self._answers.commit(
                responses.withColumn("model_id", F.lit(model_id).cast("long")), batch_id
            )

        return foreach_deduplicated_batch(
            requests.select(*self.COLUMNS), self._folder, score_batch
        )

    def read(self) -> DataFrame:
        return self._answers.read()
