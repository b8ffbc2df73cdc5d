"""Helpers for reading file streams and running streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

# Maximum input per core in a micro-batch, to bound the batch size when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 << 20

# By default Spark ignores files over a week older than the newest one, and moved files can have such timestamps.
_MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader whose batch size limit scales with cluster parallelism."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories."""
    return file_stream(spark).schema(schema).parquet(input_dir)


def checkpointed_writer(stream: DataFrame, job_dir: str) -> DataStreamWriter:
    """Return a stream writer that checkpoints to ``<job_dir>/progress``."""
    return stream.writeStream.option("checkpointLocation", f"{job_dir}/progress")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
