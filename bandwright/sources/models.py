"""Model storage: a Parquet table with one row per model version, where the latest row is the active model.

Each save atomically appends one file, so readers never see a partially written model, an interrupted save
leaves the previous model active, and past predictions can be reproduced.
Concurrent writers to the same folder are not supported.
"""

import logging
from dataclasses import asdict, replace
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bandwright.model import LEVELS_SCHEMA, Feature, Model
from bandwright.operators.lookups import MaterializedTable
from bandwright.sources.folders import SharedPath
from bandwright.sources.tables import SCHEMAS, create_local_df

log = logging.getLogger(__name__)


class NoModelError(LookupError):
    """Raised when there is no saved model to load."""


class SavedModel(NamedTuple):
    model_id: int
    model: Model


class ModelFolder:
    """A versioned model store at `path`, which need not exist before the first save."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def history(self) -> DataFrame:
        """Return every saved model version, with its `model_id` and `saved_at`."""
        if not SharedPath(self._spark, self.path).exists():
            return create_local_df(self._spark, [], SCHEMAS["saved_models"])
        return self._spark.read.schema(SCHEMAS["saved_models"]).parquet(self.path)

    def load(self) -> Model:
        """Load the active model."""
        return self.newest(1)[0].model

    def newest(self, limit: int) -> list[SavedModel]:
        """Return up to `limit` of the latest models, newest first. Raise NoModelError if there are none."""
        rows = (
            self.history().orderBy(F.desc("saved_at"), F.desc("model_id")).take(limit)
        )
        if not rows:
            raise NoModelError(f"no model is saved at {self.path}; train one first")
        return [SavedModel(row.model_id, Model.from_row(row)) for row in rows]

    def save(self, model: Model) -> int:
        """Save `model` as the new active model and return its ID."""
        model = replace(
            model, features=tuple(map(self._with_own_levels_table, model.features))
        )
        last_id, last_saved_at = (
            self.history().agg(F.max("model_id"), F.max("saved_at")).first()
        )
        model_id = (last_id or 0) + 1
        now = datetime.now(UTC).replace(tzinfo=None)
        # Guard against clock skew: the new model must sort last even if this machine's clock is behind.
        saved_at = max(now, last_saved_at or now)
        record = {"model_id": model_id, "saved_at": saved_at, **asdict(model)}
        create_local_df(self._spark, [record], SCHEMAS["saved_models"]).write.mode(
            "append"
        ).parquet(self.path)
        log.info("saved model %d to %s", model_id, self.path)
        return model_id

    def with_id_in_service(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add the `model_id` that was active as of each row's `time_column`, or null before the first model.

        Each model's validity interval is exploded into hourly bins. This turns the range join into an equi-join
        whose per-row cost does not grow with the history. The latest interval is open-ended and needs no join.
        """
        replaced_at = (
            F.lead("saved_at")
            .over(Window.orderBy("saved_at", "model_id"))
            .alias("replaced_at")
        )
        intervals_df = self.history().select("model_id", "saved_at", replaced_at)
        hours = F.sequence(
            _epoch_hour(F.col("saved_at")),
            _epoch_hour(F.coalesce("replaced_at", "saved_at")),
        )
        latest = F.max(F.struct("saved_at", "model_id"))
        lookup = MaterializedTable(
            intervals_df.withColumn("hour", F.explode(hours)),
            time=latest["saved_at"].cast("string"),
            id=latest["model_id"],
        )
        ts = F.col(time_column)
        in_interval = (
            (_epoch_hour(ts) == F.col("hour"))
            & (ts >= F.col("saved_at"))
            & (ts < F.col("replaced_at"))
        )
        latest_id_if_active = F.when(
            ts >= F.lit(lookup.measures["time"]).cast("timestamp_ntz"),
            lookup.measures["id"],
        )
        joined_df = df.join(lookup.join_side(), in_interval, "left")
        return joined_df.select(
            *df.columns, F.coalesce("model_id", latest_id_if_active).alias("model_id")
        )

    def _with_own_levels_table(self, feature: Feature) -> Feature:
        """Copy the feature's vocabulary table, if any, into the model folder so the saved model is self-contained."""
        if not feature.levels_table:
            return feature
        levels_path = str(SharedPath(self._spark, f"{self.path}/_levels/{uuid4().hex}"))
        self._spark.read.schema(LEVELS_SCHEMA).parquet(
            feature.levels_table
        ).write.parquet(levels_path)
        return replace(feature, levels_table=levels_path)


def _epoch_hour(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)
