"""Incrementally maintain a confusion matrix from streams of requests and reported outcomes (true bands).

Corrected or withdrawn outcomes require retractions, which stream-stream joins do not support. Instead, both sides
are persisted. The requests affected by a micro-batch are joined to their outcomes before and after applying it,
and the delta is added to the stored counts. Each batch reads only the buckets containing its IDs and shuffles
only the affected requests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwright.cars import BANDS, FEATURE_COLUMNS
from bandwright.functions.text import string_array
from bandwright.model import Model
from bandwright.operators.id_sets import (
    ID_BUCKET_EXPR,
    WORD_BUCKET_EXPR,
    PACKED_SCHEMA,
    IdSet,
    pack_ids,
    unite_ids,
)
from bandwright.operators.outcomes import (
    OUTCOME_SCHEMA,
    count_true_bands,
    latest_outcomes,
)
from bandwright.operators.scoring import predict, encode_scorable_rows
from bandwright.sources.folders import materialize
from bandwright.sources.stored import MergedTable, totals_table
from bandwright.streaming.running import checkpointed_writer


class StreamingConfusionMatrix:
    """Counts requests by true and predicted band. Requests and outcomes may arrive in either order, with any delay."""

    COLUMNS = ("request_id", *FEATURE_COLUMNS)

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self._folder = job_dir
        prediction_schema = f"{PACKED_SCHEMA}, predicted_band string"
        self._answers = MergedTable(
            spark, f"{job_dir}/answers", prediction_schema, unite_ids, WORD_BUCKET_EXPR
        )
        self._outcomes = MergedTable(
            spark,
            f"{job_dir}/outcomes",
            OUTCOME_SCHEMA,
            latest_outcomes,
            ID_BUCKET_EXPR,
        )
        self._cells = totals_table(
            spark,
            f"{job_dir}/cells",
            "true_band string, predicted_band string",
            ["n_requests"],
        )

    def job(
        self, requests: DataFrame, outcomes: DataFrame, model: Model
    ) -> DataStreamWriter:
        """Build the stream writer.

        `model` must not change for the lifetime of the job directory, or a redelivered request could be counted twice.
        """
        scored = predict(encode_scorable_rows(requests, model, FEATURE_COLUMNS), model)
        predictions = scored.selectExpr(
            "request_id", "predicted_label AS predicted_band"
        )
        events = predictions.unionByName(outcomes, allowMissingColumns=True)
        return checkpointed_writer(events, self._folder).foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self._cells.merged().filter("n_requests > 0")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df)
        predictions = pack_ids(events.filter("outcome_id IS NULL"), "predicted_band")
        outcomes = latest_outcomes(
            events.filter("outcome_id IS NOT NULL").drop("predicted_band")
        )
        self._answers.add(predictions, batch_id)
        self._outcomes.add(outcomes, batch_id)

        affected_ids = IdSet.of(events)
        old_predictions = materialize(
            affected_ids.intersect(self._answers.read(batch_id, affected_ids.buckets))
        )
        old_outcomes = materialize(
            affected_ids.narrow(self._outcomes.read(batch_id, affected_ids.buckets))
        )
        before = _confusion_deltas(old_predictions, old_outcomes, sign=-1)
        after = _confusion_deltas(
            old_predictions.unionByName(predictions),
            old_outcomes.unionByName(outcomes),
            sign=1,
        )
        deltas = (
            before.union(after)
            .groupBy("true_band", "predicted_band")
            .agg(F.sum("change").alias("n_requests"))
        )
        self._cells.add(deltas, batch_id)


def _confusion_deltas(
    predictions: DataFrame, outcomes: DataFrame, sign: int
) -> DataFrame:
    exploded_counts = F.inline(F.arrays_zip(string_array(BANDS), "n_true")).alias(
        "true_band", "n"
    )
    band_counts = count_true_bands(unite_ids(predictions), outcomes)
    return band_counts.select("predicted_band", exploded_counts).withColumn(
        "change", F.col("n") * sign
    )
