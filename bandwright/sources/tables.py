"""Input table schemas and I/O. Schemas are explicit, so reads skip schema inference and trigger no Spark job."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bandwright.cars import CSV_COLUMNS, FEATURE_COLUMNS
from bandwright.model import MODEL_SCHEMA
from bandwright.sources.folders import replacing


def string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    "car_lines": "line_id bigint, file_name string, line_text string",
    "cars": (
        f"car_id bigint, {string_schema(CSV_COLUMNS)}, "
        "trim_code string, dealer_id bigint, listed_at timestamp_ntz"
    ),
    "price_requests": (
        f"request_id bigint, dealer_id bigint, {string_schema(FEATURE_COLUMNS)}, "
        "requested_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "request_outcomes": "outcome_id bigint, request_id bigint, buying string, confirmed_at timestamp_ntz",
    "saved_models": f"model_id bigint, saved_at timestamp_ntz, {MODEL_SCHEMA}",
    "price_ranges": "band string, price_range string",
    "run_settings": string_schema(
        (
            "run_name",
            "elastic_net_params",
            "reg_params",
            "metric_name",
            "fold_count",
            "feature_cols",
        )
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` as Parquet and read it back. Any existing table is backed up next to `path`."""
    with replacing(df.sparkSession, path, "_SUCCESS") as output_dir:
        df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records. Using Arrow instead of a list avoids starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), arrow_schema(schema)), schema
    )
