"""Encode categories by frequency rank within each training set, using aggregations and joins across all sets."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.functions.sizes import row_bytes
from bandwright.functions.text import MAX_STRING_LITERALS
from bandwright.limits import MODEL_BYTES
from bandwright.model import Task
from bandwright.operators.lookups import MaterializedTable
from bandwright.operators.scoring import encode_by_key
from bandwright.operators.vocabulary import code_stddev_sql, rank_by_frequency
from bandwright.sources.folders import materialize, new_scratch_path

# Per-cell row counts for each role: fitting the encoding, training and evaluation.
ROLES = ("n_encode", "n_train", "n_test")

# Target number of cells per block, and approximate maximum number of blocks per Spark task.
_BLOCK_CELLS, _TASK_BLOCKS = 256, 1024

# Size of a vocabulary entry, excluding its text.
_ENTRY_BYTES = 64


class EncodedSets:
    """Numerically encoded training sets, built from `cells` with a `set`, the task's columns and the `ROLES` counts.

    `sets` has one row per set: its `ROLES` counts, `n_blocks`, `classes` in code order, `class_sizes` (training rows
    per class) and feature standard `deviations`. See `newton.minimise` for the schema of `blocks`. Cells are assigned
    to blocks by a hash of their values, and blocks are distributed across partitions regardless of their set.
    """

    def __init__(self, cells: DataFrame, task: Task, min_rows: int) -> None:
        self._task, self._spark = task, cells.sparkSession
        size_estimates = (
            f"approx_count_distinct(`{name}`) * max(octet_length(`{name}`) + {_ENTRY_BYTES})"
            for name in task.columns
        )
        cell_table = MaterializedTable(
            cells, vocabulary_bytes=F.expr(f"greatest(0, {', '.join(size_estimates)})")
        )

        # Position 0 is the label.
        unpivoted = cell_table.rows.select(
            "set",
            *ROLES,
            F.posexplode(F.array(*task.columns)).alias("position", "category"),
        )
        counts = unpivoted.groupBy("set", "position", "category").agg(
            *map(
                F.expr,
                (
                    "sum(n_encode) n_rows",
                    "sum(n_train) n_train",
                    "sum(n_test) n_test",
                    "count(*) n_cells",
                ),
            )
        )
        self._entries = rank_by_frequency(
            counts, ["set", "position"], cell_table.measures["vocabulary_bytes"]
        )
        sets = self._entries.groupBy("set").agg(*self._summaries())
        if min_rows:
            sets = sets.filter(
                f"n_train >= {min_rows} AND size(array_remove(class_sizes, 0L)) > 1"
            )
        self._share = MODEL_BYTES.of(self._spark) // len(task.features)
        is_long = (
            F.bool_or(self._is_long(f"levels_{i}")) for i in range(len(task.features))
        )
        self.sets = MaterializedTable(
            sets,
            n_blocks=F.expr("zeroifnull(sum(n_blocks))"),
            is_long=F.array(*is_long),
        )
        self.blocks = self._in_blocks(cell_table.rows)

    def described(self, with_levels: bool) -> DataFrame:
        """Return `sets` with `levels` and `tables` arrays holding each feature's full vocabulary, inline or by path."""
        sets, levels, tables = self.sets.rows, [], []
        for i, name in enumerate(self._task.features):
            needs_join = with_levels and name in self._long_vocabularies
            if needs_join:
                full_vocab = self._whole_vocabularies(self._long_vocabularies[name])
                sets = sets.drop(f"levels_{i}").join(
                    full_vocab.toDF("set", f"levels_{i}", f"table_{i}"), "set", "left"
                )
            levels.append(
                f"levels_{i}" if with_levels else "CAST(array() AS array<string>)"
            )
            tables.append(f"table_{i}" if needs_join else "string(NULL)")
        return sets.selectExpr(
            "*",
            f"array({', '.join(levels)}) AS levels",
            f"array({', '.join(tables)}) AS tables",
        )

    def _summaries(self) -> list[Column]:
        """Build the per-set aggregates of vocabulary entries. ``levels_<i>`` holds only the most frequent values."""

        def collect_sorted_by_code(condition: str, column: str) -> str:
            return f"sort_array(collect_list(if({condition}, struct(code, {column}), NULL))).{column}"

        feature_filters = [
            f"position = {i + 1}" for i in range(len(self._task.features))
        ]
        top_levels = [
            collect_sorted_by_code(
                f"{predicate} AND n_rows > 0 AND code < {MAX_STRING_LITERALS}",
                "category",
            )
            for predicate in feature_filters
        ]
        agg_exprs = (
            "sum(if(position = 0, n_rows, 0)) AS n_encode",
            "sum(if(position = 0, n_train, 0)) AS n_train",
            "sum(if(position = 0, n_test, 0)) AS n_test",
            f"ceil(sum(if(position = 0, n_cells, 0)) / {_BLOCK_CELLS}) AS n_blocks",
            f"{collect_sorted_by_code('position = 0', 'category')} AS classes",
            f"{collect_sorted_by_code('position = 0', 'n_train')} AS class_sizes",
            f"array({', '.join(code_stddev_sql(f'if({predicate}, n_rows, 0)') for predicate in feature_filters)}) AS deviations",
            *(f"{levels} AS levels_{i}" for i, levels in enumerate(top_levels)),
        )
        return list(map(F.expr, agg_exprs))

    def _is_long(self, levels_col: str) -> Column:
        n_bytes = F.size(levels_col) * _ENTRY_BYTES + F.octet_length(
            F.array_join(levels_col, "")
        )
        return (F.size(levels_col) == MAX_STRING_LITERALS) | (n_bytes > self._share)

    @cached_property
    def _long_vocabularies(self) -> dict[str, DataFrame]:
        """Lookup tables (`set`, `category`, `code`) for features whose vocabulary is large in at least one set."""
        positions = {
            name: i + 1
            for i, name in enumerate(self._task.features)
            if self.sets.measures["is_long"][i]
        }
        entries = materialize(self._entries.filter("n_rows > 0")) if positions else None
        return {
            name: entries.filter(f"position = {pos}").select("set", "category", "code")
            for name, pos in positions.items()
        }

    def _in_blocks(self, cells: DataFrame) -> DataFrame:
        task = self._task
        projected = cells.selectExpr(
            "set",
            *(f"`{name}`" for name in task.columns),
            "array(n_train, n_test) AS counts",
        )
        joined = self.sets.look_up(projected, "set").filter("n_blocks IS NOT NULL")
        code_cols = ", ".join(f"code_{i}" for i in range(len(task.features)))
        encoded = encode_by_key(
            joined, "set", task.features, self._long_vocabularies
        ).select(
            "set",
            F.pmod(F.xxhash64(*task.columns), "n_blocks").alias("block"),
            F.expr(
                f"array(array_position(classes, `{task.label}`) - 1) || counts || array({code_cols}) AS cell"
            ),
        )
        # Blocks are small but compute-heavy, so set the partition count explicitly to prevent AQE coalescing.
        n_blocks = self.sets.measures["n_blocks"]
        n_partitions = max(
            min(n_blocks // 2, self._spark.sparkContext.defaultParallelism),
            1 + n_blocks // _TASK_BLOCKS,
        )
        blocks = encoded.repartition(n_partitions, "set", "block").groupBy(
            "set", "block"
        )
        return materialize(
            blocks.agg(F.expr("sort_array(collect_list(cell)) AS cells"))
        )

    def _whole_vocabularies(self, entries: DataFrame) -> DataFrame:
        """Return a feature's levels per `set`, or a new table's path if they exceed its share of `MODEL_BYTES`."""
        sizes = entries.groupBy("set").agg(F.sum(row_bytes(entries)).alias("n_bytes"))
        partition_key = F.md5(
            F.concat(F.lit(uuid4().hex), F.col("set").cast("string"))
        ).alias("part")
        oversized = MaterializedTable(
            sizes.filter(F.col("n_bytes") > self._share).select("set", partition_key)
        )
        tagged_entries = oversized.look_up(entries, "set")
        path = new_scratch_path(self._spark, "levels")
        if oversized.n_rows:
            tagged_entries.filter("part IS NOT NULL").drop("set").write.partitionBy(
                "part"
            ).parquet(path)
        levels = F.expr("sort_array(collect_list(struct(code, category))).category")
        inlined = (
            tagged_entries.filter("part IS NULL")
            .groupBy("set")
            .agg(levels, F.lit(None))
        )
        return inlined.union(
            oversized.rows.select(
                "set", F.array(), F.concat(F.lit(f"{path}/part="), "part")
            )
        )
