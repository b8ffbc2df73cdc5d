"""Utilities for the cluster's shared file system: scratch space, checkpoints and basic file operations."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession


class SharedPath:
    """A path on any file system that Spark can read, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names_descending(self, depth: int = 1) -> Iterator[str]:
        """Yield non-hidden relative paths `depth` levels down, in descending order. A missing folder yields nothing."""
        statuses = self._files.globStatus(self._path.suffix("/[^_.]*" * depth)) or []
        for i in reversed(range(len(statuses))):
            yield "/".join(statuses[i].getPath().toString().split("/")[-depth:])

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_empty_file(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def move_within(self, source: str, target: str) -> None:
        """Move a file; both paths are relative to this folder."""
        if not self._files.rename(
            self._path.suffix(f"/{source}"), self._path.suffix(f"/{target}")
        ):
            raise OSError(f"cannot move {source} to {target} in {self}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        # Fall back to the session's temporary directory, which Spark removes when the session ends.
        checkpoint_dir = f"{SparkFiles.getRootDirectory()}/checkpoints"
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, for output that a returned DataFrame reads lazily."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/bandwright/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the checkpoint directory and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    temp_dir = SharedPath(spark, path)
    temp_dir.create_folder()
    try:
        yield path
    finally:
        temp_dir._files.delete(temp_dir._path, True)


@contextmanager
def replacing(spark: SparkSession, path: str, mark: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` on success, or `path` itself if it does not exist yet.

    Nothing is deleted. Previous output, identified by the marker entry `mark`, stays in place until the block
    succeeds and is then backed up as ``<path>.before-<time>``. Any other contents of `path` raise FileExistsError.
    """
    target = SharedPath(spark, path)
    if not target.exists():
        yield path
        return
    if (
        any(target.names_descending())
        and not SharedPath(spark, f"{path}/{mark}").exists()
    ):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    yield f"{target}.new-{timestamp}"
    target.move_to(SharedPath(spark, f"{target}.before-{timestamp}"))
    SharedPath(spark, f"{target}.new-{timestamp}").move_to(target)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so it is not recomputed on reuse or after executor loss."""
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_df = df.checkpoint()
    plan = checkpointed_df._jdf.queryExecution().logical()
    if plan.stats().sizeInBytes() < 1 << 63:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the number of digits
    # would double on each iteration until planning took minutes, so drop the estimate once it is meaninglessly large.
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute the named aggregates over all rows in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get
