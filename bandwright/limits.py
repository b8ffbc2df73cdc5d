"""Size limits in bytes. Each can be overridden in the Spark session configuration."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables above this size use a shuffle join; only their hot keys are broadcast.
BROADCAST_BYTES = Limit("spark.bandwright.maxBroadcastBytes", 32 << 20)

# Vocabularies above this size use a distributed sort instead of a single-task sort.
SORT_BYTES = Limit("spark.bandwright.maxSortBytes", 4 << 20)

# Vocabularies up to this size are stored inline in the model row. Larger ones are stored as tables alongside it.
MODEL_BYTES = Limit("spark.bandwright.maxModelBytes", 64 << 20)
