"""Windowed counts over the request stream. Each micro-batch updates stored totals, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwright.cars import FEATURE_COLUMNS
from bandwright.model import Model
from bandwright.operators.monitoring import hourly_band_counts, sliding_reject_counts
from bandwright.sources.stored import totals_table
from bandwright.streaming.first_deliveries import foreach_deduplicated_batch


class BandMonitor:
    """Counts requests by event-time hour and predicted band, including how many arrived over an hour late."""

    COLUMNS = ("request_id", *FEATURE_COLUMNS, "requested_at", "received_at")

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self._folder = job_dir
        key_schema = "hour_start timestamp_ntz, predicted_band string"
        self._counts = totals_table(
            spark, f"{job_dir}/counts", key_schema, ["n_requests", "n_late"]
        )

    def job(self, requests: DataFrame, model: Model) -> DataStreamWriter:
        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            self._counts.add(hourly_band_counts(batch_df, model), batch_id)

        return foreach_deduplicated_batch(
            requests.select(*self.COLUMNS), self._folder, update_counts
        )

    def read(self) -> DataFrame:
        return self._counts.merged()


class RejectMonitor:
    """Tracks the request rejection rate over sliding windows on `received_at`."""

    COLUMNS = ("request_id", *FEATURE_COLUMNS, "received_at")

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self._folder = job_dir
        count_cols = ["n_requests", "n_missing", "n_unseen"]
        self._counts = totals_table(
            spark, f"{job_dir}/counts", "window_start timestamp_ntz", count_cols
        )

    def job(
        self,
        requests: DataFrame,
        model: Model,
        length: str = "6 hours",
        slide: str = "1 hour",
    ) -> DataStreamWriter:
        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            self._counts.add(
                sliding_reject_counts(batch_df, model, length, slide), batch_id
            )

        return foreach_deduplicated_batch(
            requests.select(*self.COLUMNS), self._folder, update_counts
        )

    def read(self) -> DataFrame:
        return self._counts.merged().withColumn(
            "reject_rate", F.expr("(n_missing + n_unseen) / n_requests")
        )
