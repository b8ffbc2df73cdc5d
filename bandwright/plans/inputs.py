"""Shared inputs for the built-in queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bandwright.cars import PRICE_TASK
from bandwright.model import Model
from bandwright.sources.csv_files import write_csv_folder
from bandwright.sources.folders import new_scratch_path, temporary_folder
from bandwright.sources.models import ModelFolder
from bandwright.sources.tables import read_table, table_path


class Inputs:
    """Lazily loaded input tables. Queries treat `data_dir` as read-only."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self.models = ModelFolder(spark, table_path(data_dir, "saved_models"))

    @cached_property
    def model(self) -> Model:
        """The latest saved model."""
        return self.models.load()

    @cached_property
    def cars(self) -> DataFrame:
        return self._read("cars")

    @cached_property
    def usable_cars(self) -> DataFrame:
        """Cars with one of the four valid bands and all five features present."""
        return PRICE_TASK.usable_rows(self.cars)

    @cached_property
    def lines(self) -> DataFrame:
        return self._read("car_lines")

    @cached_property
    def requests(self) -> DataFrame:
        return self._read("price_requests")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self._read("request_outcomes")

    @cached_property
    def ranges(self) -> DataFrame:
        return self._read("price_ranges")

    @cached_property
    def runs(self) -> DataFrame:
        return self._read("run_settings")

    @contextmanager
    def csv_folder(self) -> Iterator[str]:
        """Write the logged CSV lines to a temporary folder and yield its path. The folder is removed on exit."""
        with temporary_folder(self._spark, "csv") as temp_dir:
            write_csv_folder(self.lines, f"{temp_dir}/files")
            yield f"{temp_dir}/files"

    def _read(self, table_name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, table_name)


def new_model_folder(spark: SparkSession) -> ModelFolder:
    """Return an empty model folder for a training query."""
    return ModelFolder(spark, new_scratch_path(spark, "models"))
