"""The table of labelled requests used for retraining, updated incrementally as outcomes are reported."""

from pyspark.sql import DataFrame, SparkSession

from bandwright.cars import FEATURE_COLUMNS
from bandwright.operators.id_sets import ID_BUCKET_EXPR
from bandwright.operators.outcomes import (
    OUTCOME_SCHEMA,
    latest_outcomes,
    latest_outcomes_with_features,
    with_true_band,
)
from bandwright.sources.folders import materialize
from bandwright.sources.stored import BatchTable, MergedTable
from bandwright.sources.tables import string_schema

_SCHEMA = f"{OUTCOME_SCHEMA}, {string_schema(FEATURE_COLUMNS)}"


class LabelledRequests:
    """Stores the latest outcome and the features of each request that has an outcome.

    A first report inserts the request, a correction updates it, and a withdrawal deletes it. Deletes
    leave a tombstone so that an older, late-arriving report cannot reinsert the request.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(
            spark, f"{path}/matched", _SCHEMA, latest_outcomes, ID_BUCKET_EXPR
        )
        self._waiting = BatchTable(spark, f"{path}/waiting", OUTCOME_SCHEMA)

    def apply(self, outcomes: DataFrame, requests: DataFrame) -> None:
        """Join a batch of outcomes to the requests logged so far and merge them into the table.

        The merge is idempotent and independent of batch order. An outcome whose request has not been logged yet
        stays pending and is retried with every later batch.
        """
        pending = self._waiting.read().unionByName(outcomes)
        joined = materialize(latest_outcomes_with_features(pending, requests, "left"))
        self._table.add(joined.filter("is_matched"))
        # A failure between the two commits leaves matched outcomes pending, but reapplying them is a no-op.
        self._waiting.commit(joined.filter("is_matched IS NULL"), whole=True)

    def read(self) -> DataFrame:
        """Return the requests that currently have a ground-truth band."""
        return with_true_band(self._table.merged()).select(
            "request_id", "outcome_id", "buying", *FEATURE_COLUMNS
        )
