"""Scoring jobs for a single car, a full batch of requests, or daily increments."""

import logging
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bandwright.functions.dates import in_period
from bandwright.model import Model
from bandwright.operators.id_sets import pack_ids, unpack_ids
from bandwright.operators.lookups import MaterializedTable
from bandwright.operators.requests import (
    answer_requests,
    decode_verdict,
    with_price_range,
    with_verdict,
)
from bandwright.sources.models import ModelFolder
from bandwright.sources.spark_ml import pipeline_exists, load_pipeline
from bandwright.sources.stored import DatePartitionedTable
from bandwright.sources.tables import SCHEMAS, create_local_df, write_table

log = logging.getLogger(__name__)

_DAILY_SCHEMA = "request_id bigint, status string, predicted_band string, price_range string, received_day date"


def load_model(spark: SparkSession, model_folder: str) -> Model:
    """Load the Spark ML pipeline published in the folder if there is one, else the active `ModelFolder` model."""
    if pipeline_exists(spark, model_folder):
        return load_pipeline(model_folder)
    return ModelFolder(spark, model_folder).load()


def price_requests(
    requests: DataFrame, model_folder: str, ranges: DataFrame, output_path: str
) -> DataFrame:
    """Write a prediction or rejection for every request to `output_path`, and return the table.

    A rerun overwrites the table only on success, and keeps the previous version alongside it.
    """
    model = load_model(requests.sparkSession, model_folder)
    predictions = write_table(answer_requests(requests, model, ranges), output_path)
    log.info("recorded the answers of the model at %s in %s", model_folder, output_path)
    return predictions


def quote(car: Mapping[str, str | None], model_folder: str, ranges: DataFrame) -> Row:
    """Return the `status`, `predicted_band` and `price_range` of one car, given its features by name."""
    spark = ranges.sparkSession
    request = create_local_df(
        spark, [{**car, "request_id": 0}], SCHEMAS["price_requests"]
    )
    return (
        answer_requests(request, load_model(spark, model_folder), ranges)
        .drop("request_id")
        .first()
    )


class DailyPredictions:
    """A predictions table partitioned by `received_day` and updated incrementally by scheduled runs.

    Redelivered requests keep their original timestamp, so duplicates always fall in the same partition. Each
    run commits atomically; if one fails, the next run picks up its requests.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DatePartitionedTable(spark, path, _DAILY_SCHEMA, "received_day")

    def score_new_requests(
        self,
        requests: DataFrame,
        model: Model,
        ranges: DataFrame,
        since: date | None = None,
        until: date | None = None,
    ) -> None:
        """Score the requests that have no stored prediction, and rewrite the affected partitions.

        New requests are detected by id, so `requests` may be the full log or any subset, including late-arriving
        data. `since` and `until` limit the date range; if the input is also partitioned by `received_day`,
        partitions outside that range are pruned.
        """
        requests = _filter_by_received_day(requests, since, until)
        incoming_ids, incoming_day_filter = _materialize_with_day_filter(
            pack_ids(requests, "received_day")
        )
        existing = self.read().filter(incoming_day_filter)
        existing_ids = pack_ids(existing, "received_day").withColumnRenamed(
            "bits", "answered"
        )
        id_diff = incoming_ids.rows.join(
            existing_ids, ["received_day", "word"], "left"
        ).selectExpr("received_day", "word", "bits & ~zeroifnull(answered) AS due")
        pending_ids, pending_day_filter = _materialize_with_day_filter(
            id_diff.filter("due != 0")
        )
        if pending_ids.n_rows:
            scored = _predict_packed(
                requests.filter(pending_day_filter), model, ranges
            ).join(pending_ids.rows, ["received_day", "word"])
            new_predictions = scored.withColumn("bits", F.expr("bits & due")).drop(
                "due"
            )
            self._commit(
                new_predictions.unionByName(
                    pack_ids(
                        existing.filter(pending_day_filter),
                        *existing.drop("request_id").columns
                    )
                )
            )
        log.info("answered new requests of %d days", len(pending_ids.measures["days"]))

    def rescore_day(
        self, requests: DataFrame, model: Model, ranges: DataFrame, day: date
    ) -> None:
        """Rescore the requests received on `day` and overwrite only that partition."""
        self._commit(
            _predict_packed(
                _filter_by_received_day(requests, day, day + timedelta(days=1)),
                model,
                ranges,
            )
        )
        log.info("answered the requests received on %s again", day)

    def read(self) -> DataFrame:
        return self._table.read()

    def _commit(self, packed: DataFrame) -> None:
        # Without rebalancing, every task would write a file for every day. The hint also splits skewed partitions.
        self._table.commit(unpack_ids(packed.hint("rebalance", "received_day")))


def _filter_by_received_day(
    requests: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    if "received_day" not in requests.columns:
        requests = requests.withColumn("received_day", F.to_date("received_at"))
    return requests.filter(in_period("received_day", start, end))


def _predict_packed(requests: DataFrame, model: Model, ranges: DataFrame) -> DataFrame:
    packed = pack_ids(with_verdict(requests, model), "received_day", "verdict")
    return with_price_range(decode_verdict(packed, model.labels), ranges, model.labels)


def _materialize_with_day_filter(packed: DataFrame) -> tuple[MaterializedTable, Column]:
    """Materialize `packed` and return it with a predicate matching its `received_day` values."""
    table = MaterializedTable(
        packed, days=F.collect_set("received_day").cast("array<string>")
    )
    return table, F.col("received_day").isin(
        list(map(date.fromisoformat, table.measures["days"]))
    )
