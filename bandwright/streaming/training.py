"""Streaming jobs for training: ingest new CSV files and refit the model as labelled rows arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwright.cars import FEATURE_COLUMNS, PRICE_TASK
from bandwright.functions.text import all_present
from bandwright.jobs.load_csv import (
    read_loaded_rows,
    read_quarantined_lines,
    route_lines,
)
from bandwright.learning.training_sets import fit_model
from bandwright.model import NoTrainingRowsError, Penalty, Task
from bandwright.operators.counting import WEIGHT_COL, count_profiles
from bandwright.sources.models import ModelFolder
from bandwright.sources.stored import totals_table
from bandwright.sources.tables import string_schema
from bandwright.streaming.running import checkpointed_writer

log = logging.getLogger(__name__)


class CsvIngest:
    """Appends valid CSV lines to the training table and quarantines the rest.

    The file sink commits both outputs together with the stream's progress, so a restart never loads a file twice.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self._spark = spark
        self._folder = job_dir
        self._output = f"{job_dir}/lines"

    def job(self, lines: DataFrame) -> DataStreamWriter:
        error = F.when(~all_present(FEATURE_COLUMNS), "missing feature").when(
            ~PRICE_TASK.is_usable(), "unknown band"
        )
        writer = checkpointed_writer(route_lines(lines, error), self._folder)
        return (
            writer.format("parquet")
            .partitionBy("destination")
            .option("path", self._output)
        )

    def read(self) -> DataFrame:
        return read_loaded_rows(self._spark, self._output)

    def quarantine(self) -> DataFrame:
        return read_quarantined_lines(self._spark, self._output)


class ContinuousRefit:
    """Refits the model after each micro-batch on all rows received so far.

    Stores row counts per label and feature profile, which are sufficient statistics for the fit. Vocabularies,
    standard deviations and weights therefore match those of a batch run without rereading historical rows.
    """

    def __init__(self, spark: SparkSession, job_dir: str, task: Task) -> None:
        self._folder = job_dir
        self._task = task
        self._counts = totals_table(
            spark, f"{job_dir}/counts", string_schema(task.columns), [WEIGHT_COL]
        )

    def job(
        self, df: DataFrame, penalty: Penalty, models: ModelFolder
    ) -> DataStreamWriter:
        def refit(batch_df: DataFrame, batch_id: int) -> None:
            self._counts.add(count_profiles(batch_df, *batch_df.columns), batch_id)
            try:
                models.save(fit_model(self._counts.read(), self._task, penalty))
            except NoTrainingRowsError:
                log.warning(
                    "no usable rows have arrived by batch %d, so there is no model yet",
                    batch_id,
                )

        return checkpointed_writer(
            self._task.usable_rows(df).select(*self._task.columns), self._folder
        ).foreachBatch(refit)

    def read(self) -> DataFrame:
        """Return the cumulative row counts per label and feature profile."""
        return self._counts.merged()
