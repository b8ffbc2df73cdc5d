"""Application configuration: an INI file, and a YAML file that maps bands to price ranges."""

from collections.abc import Mapping
from configparser import ConfigParser
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bandwright.settings import InvalidSettings, TrainingSettings
from bandwright.sources.tables import SCHEMAS, create_local_df


class AppConfig:
    """An INI file with the sections [APP] and, optionally, [LOGS]; `examples/pricing.ini` shows every key."""

    def __init__(self, path: str) -> None:
        self._file = ConfigParser()
        self._file.read_string(Path(path).read_text(encoding="utf-8"), source=path)

    @property
    def csv_folder(self) -> str:
        return self._required("CSV_DIR")

    @property
    def model_folder(self) -> str:
        return self._required("LR_MODEL_DIR")

    @property
    def price_mapping(self) -> str:
        return self._required("PRICE_MAPPING_FILE")

    @property
    def training(self) -> TrainingSettings:
        return TrainingSettings.from_text(
            elastic_nets=self._optional("LR_ELASTIC_NET_PARAM"),
            regs=self._optional("LR_REG_PARAM"),
            metric=self._optional("LR_METRIC_NAME"),
            folds=self._optional("DATA_SPLIT_COUNT"),
            features=self._optional("FEATURE_STRING_COLS"),
        )

    @property
    def log_level(self) -> str:
        return (self._optional("LOG_LEVEL", "LOGS") or "INFO").upper()

    @property
    def log_file(self) -> str | None:
        return self._optional("LOG_FILE", "LOGS")

    @property
    def error_file(self) -> str | None:
        return self._optional("ERR_FILE", "LOGS")

    def _optional(self, key: str, section: str = "APP") -> str | None:
        return self._file.get(section, key, fallback=None)

    def _required(self, key: str) -> str:
        if value := self._optional(key):
            return value
        raise InvalidSettings([f"{key} is not set in the section [APP]"])


def create_price_ranges_df(
    spark: SparkSession, ranges: Mapping[str, str | None]
) -> DataFrame:
    """Create a lookup DataFrame from a mapping of band to price range."""
    records = [
        {"band": str(band), "price_range": None if text is None else str(text)}
        for band, text in ranges.items()
    ]
    return create_local_df(spark, records, SCHEMAS["price_ranges"])


def read_price_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Read price ranges from the ``predict_values`` key of a local YAML file, or from a Parquet table."""
    if not path.endswith((".yaml", ".yml")):
        return spark.read.schema(SCHEMAS["price_ranges"]).parquet(path)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "a YAML price mapping needs PyYAML; install it or give a Parquet table"
        ) from error
    document = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    ranges = document.get("predict_values") if isinstance(document, dict) else None
    if not isinstance(ranges, dict):
        raise InvalidSettings([f"{path} has no mapping under the key predict_values"])
    return create_price_ranges_df(spark, ranges)
