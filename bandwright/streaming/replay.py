"""Replay logged rows through a streaming job in chunks, to backfill it or reproduce a past period."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby
from math import ceil
from posixpath import dirname

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bandwright.sources.csv_files import read_csv_lines, write_csv_folder
from bandwright.sources.folders import SharedPath
from bandwright.streaming.running import run_available_now, file_stream, parquet_stream

NUM_CHUNKS = 3

# Small row groups let all cores read a chunk in parallel, even if only a few tasks wrote it.
_ROW_GROUP_ROWS = 50_000


def assign_chunk_by_time(df: DataFrame, time_col: str) -> Column:
    """Return a zero-based chunk index that splits the date range of `df` evenly. Null timestamps go to chunk 0."""
    day = F.unix_date(F.to_date(time_col))
    min_day, max_day = df.agg(
        F.zeroifnull(F.min(day)), F.zeroifnull(F.max(day))
    ).first()
    return F.zeroifnull(F.floor((day - min_day) * NUM_CHUNKS / (max_day - min_day + 1)))


class Replay:
    """Feeds a stream by moving files unchanged from ``<replay_dir>/staged`` to its source, ``<replay_dir>/inbox``.

    `files` lists (source, target) paths relative to those two directories, in delivery order.
    """

    def __init__(
        self, stream: DataFrame, replay_dir: str, files: Sequence[tuple[str, str]]
    ) -> None:
        self.stream = stream
        self._folder = SharedPath(stream.sparkSession, replay_dir)
        self._files = files

    @classmethod
    def of_table(cls, df: DataFrame, replay_dir: str) -> Replay:
        """Stage a table as Parquet files to be replayed in storage order."""
        spark = df.sparkSession
        writer = df.write.option("maxRecordsPerFile", ceil(df.count() / NUM_CHUNKS))
        writer.option("parquet.block.row.count.limit", _ROW_GROUP_ROWS).parquet(
            f"{replay_dir}/staged"
        )
        files = [
            (name, name)
            for name in sorted(
                SharedPath(spark, f"{replay_dir}/staged").names_descending()
            )
        ]
        SharedPath(spark, f"{replay_dir}/inbox").create_folder()
        return cls(
            parquet_stream(spark, f"{replay_dir}/inbox", df.schema), replay_dir, files
        )

    @classmethod
    def of_csv_lines(cls, lines: DataFrame, replay_dir: str) -> Replay:
        """Replay logged CSV lines under their original file names. Parts of a split file go to separate directories."""
        spark = lines.sparkSession
        write_csv_folder(lines, f"{replay_dir}/staged")
        part_files = sorted(
            SharedPath(spark, f"{replay_dir}/staged").names_descending(depth=2)
        )
        files = [
            (part_file, f"{part_index}/{partition.removeprefix('file_name=')}")
            for partition, partition_files in groupby(part_files, dirname)
            for part_index, part_file in enumerate(partition_files)
        ]
        for subdir in {"0", *(dirname(target) for _, target in files)}:
            SharedPath(spark, f"{replay_dir}/inbox/{subdir}").create_folder()
        return cls(
            read_csv_lines(file_stream(spark), f"{replay_dir}/inbox"), replay_dir, files
        )

    def deliver(self, chunk_index: int) -> None:
        start, end = (
            len(self._files) * i // NUM_CHUNKS for i in (chunk_index, chunk_index + 1)
        )
        for source, target in self._files[start:end]:
            self._folder.move_within(f"staged/{source}", f"inbox/{target}")


def run_replays(
    build_writer: Callable[..., DataStreamWriter], *replays: Replay
) -> None:
    """Run a streaming job on the replayed streams, restarting the query for each chunk."""
    for chunk_index in range(NUM_CHUNKS):
        for replay in replays:
            replay.deliver(chunk_index)
        run_available_now(build_writer(*(replay.stream for replay in replays)))
