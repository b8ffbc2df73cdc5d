"""Incrementally updated result tables that stay readable if a job fails mid-write.

Each update writes a new folder of Parquet files and commits it with an empty marker file. Committed folders
are never modified or deleted, so this is safe on object stores and a job can read the table it is updating.
Concurrent writers to the same table are not supported.
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from hashlib import sha256
from math import inf
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bandwright.sources.folders import SharedPath
from bandwright.sources.tables import create_local_df

_COMPACTED_SUFFIX = "-whole"


class BatchTable:
    """A table stored as a sequence of numbered batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = list(partition_by)

    def commit(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        *,
        whole: bool = False,
        label: str = "",
    ) -> None:
        """Commit a batch that `has_batch` can find by `label`. If `whole` is True, it supersedes all earlier batches.

        Streaming callers pass `batch_id` for idempotent writes: a batch replayed after a restart is skipped.
        """
        if batch := self._new_batch(
            batch_id, _hash_suffix(label) + _COMPACTED_SUFFIX * whole
        ):
            df.select(*self._columns).write.partitionBy(self._partition_by).parquet(
                self._folder(batch)
            )
            self._mark_committed(batch)

    def has_batch(self, label: str) -> bool:
        return any(_hash_suffix(label) in batch for batch in self._committed())

    def read(self, before: float = inf) -> DataFrame:
        """Read the current table, or the snapshot preceding batch ID `before`."""
        return self._read_folders(
            [self._folder(batch) for batch in self._live_batches(before)]
        )

    def _new_batch(self, batch_id: int | None, suffix: str = "") -> str | None:
        """Return a name for the next batch, or None if `batch_id` or a later batch is already committed."""
        next_id = next(map(_parse_batch_id, self._committed()), -1) + 1
        if batch_id is not None and batch_id < next_id:
            return None
        return f"{next_id if batch_id is None else batch_id:012d}-{uuid4().hex}{suffix}"

    def _mark_committed(self, batch: str) -> None:
        SharedPath(self._spark, f"{self._path}/_committed/{batch}").create_empty_file()

    def _committed(self) -> Iterator[str]:
        """Return the committed batch names, newest first."""
        return SharedPath(self._spark, f"{self._path}/_committed").names_descending()

    def _live_batches(self, before: float = inf) -> list[str]:
        """Return the committed batches back to and including the latest full snapshot."""
        live_batches = []
        for batch in self._committed():
            if _parse_batch_id(batch) < before:
                live_batches.append(batch)
                if batch.endswith(_COMPACTED_SUFFIX):
                    break
        return live_batches

    def _folder(self, batch: str) -> str:
        return f"{self._path}/batch={batch}"

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._columns)


class MergedTable(BatchTable):
    """A merge-on-read table whose batches aggregate to one row per key, such as a sum or the latest record.

    `merge` performs the aggregation and must accept its own output. `bucket` is a low-cardinality SQL expression
    over the key. A batch writes one part per affected bucket, and reads scan only the requested buckets.
    Once a bucket has `merge_after` parts of one generation, they are compacted into one part of the next. This keeps
    write amplification logarithmic, and buckets that receive no new data are not rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        bucket: str = "0",
        merge_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge
        self._bucket = bucket
        self._merge_after = merge_after

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        if not (batch := self._new_batch(batch_id)):
            return
        manifest = self._parts()
        generations = {}
        paths_to_compact = []
        for bucket, parts in manifest.items():
            latest_batches = list(parts)[-self._merge_after :]
            if (
                len(latest_batches) == self._merge_after
                and parts[latest_batches[0]] == parts[latest_batches[-1]]
            ):
                generations[bucket] = 1 + max(map(parts.pop, latest_batches))
                paths_to_compact += [
                    f"{self._folder(name)}/{bucket}" for name in latest_batches
                ]

        df = df.select(*self._columns)
        if paths_to_compact:
            df = self._merge(df.union(self._read_folders(paths_to_compact))).select(
                *self._columns
            )
        bucketed_df = df.withColumn("bucket", F.expr(self._bucket)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.sortWithinPartitions("bucket", *self._columns).write.partitionBy(
            "bucket"
        ).parquet(self._folder(batch))
        for bucket in SharedPath(self._spark, self._folder(batch)).names_descending():
            manifest.setdefault(bucket, {})[batch] = generations.get(bucket, 0)
        SharedPath(self._spark, f"{self._folder(batch)}/_parts.json").write_text(
            json.dumps(manifest)
        )
        self._mark_committed(batch)

    def read(
        self, before: float = inf, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read unmerged rows, optionally limited to `buckets` or to the snapshot preceding batch ID `before`."""
        return self._read_folders(self._part_folders(before, buckets))

    def merged(self) -> DataFrame:
        return self._merge(self.read())

    def replaced_folders(self) -> list[str]:
        """List obsolete part folders for cleanup: those needed by neither the table nor a replay of its last batch."""
        latest_batch, *earlier_batches = list(self._committed()) or ["0"]
        retained_paths = set(self._part_folders(_parse_batch_id(latest_batch)))
        paths = map(self._folder, earlier_batches)
        part_paths = (
            f"{path}/{name}"
            for path in paths
            for name in SharedPath(self._spark, path).names_descending()
        )
        return [
            part_path for part_path in part_paths if part_path not in retained_paths
        ]

    def _parts(self, before: float = inf) -> dict[str, dict[str, int]]:
        """Load the manifest, ``{bucket folder name: {batch name: generation}}``, with batches ordered oldest first."""
        latest = next(
            (batch for batch in self._committed() if _parse_batch_id(batch) < before),
            None,
        )
        return (
            json.loads(
                SharedPath(
                    self._spark, f"{self._folder(latest)}/_parts.json"
                ).read_text()
            )
            if latest
            else {}
        )

    def _part_folders(
        self, before: float, buckets: Collection[int] | None = None
    ) -> list[str]:
        manifest = self._parts(before)
        bucket_names = (
            manifest if buckets is None else [f"bucket={bucket}" for bucket in buckets]
        )
        return [
            f"{self._folder(batch)}/{name}"
            for name in bucket_names
            for batch in manifest.get(name, ())
        ]


def totals_table(
    spark: SparkSession, path: str, key_schema: str, count_cols: Sequence[str]
) -> MergedTable:
    """Return a table of running totals that sums `count_cols` per key across batches."""
    keys = StructType.fromDDL(key_schema).names
    schema = ", ".join([key_schema, *(f"{name} bigint" for name in count_cols)])
    return MergedTable(
        spark,
        path,
        schema,
        lambda df: df.groupBy(keys).sum(*count_cols).toDF(*keys, *count_cols),
    )


class DatePartitionedTable(BatchTable):
    """A date-partitioned table with dynamic partition overwrite: a batch replaces only the dates it contains."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_column: str
    ) -> None:
        super().__init__(spark, path, schema, [date_column])
        self._prefix = f"{date_column}="

    def dates(self) -> list[date]:
        return sorted(self._folder_by_date())

    def read(self, before: float = inf) -> DataFrame:
        return self._read_folders(list(self._folder_by_date(before).values()))

    def _folder_by_date(self, before: float = inf) -> dict[date, str]:
        partition_paths: dict[date, str] = {}
        for batch_dir in map(self._folder, self._live_batches(before)):
            for name in SharedPath(self._spark, batch_dir).names_descending():
                if name.startswith(self._prefix):
                    partition_paths.setdefault(
                        date.fromisoformat(name.removeprefix(self._prefix)),
                        f"{batch_dir}/{name}",
                    )
        return partition_paths


def _hash_suffix(label: str) -> str:
    return f"-{sha256(label.encode()).hexdigest()[:24]}"


def _parse_batch_id(batch: str) -> int:
    return int(batch.split("-")[0])
