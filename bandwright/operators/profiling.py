"""Profile categorical columns before training. No step collects a full vocabulary on a single node."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from bandwright.functions.text import all_present, string_to_index, index_to_string
from bandwright.model import Task
from bandwright.operators.counting import WEIGHT_COL, count_profiles, with_zero_counts

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14

# Pre-aggregate sketches into this many buckets so that no single task merges the sketches of all partitions.
_SKETCH_GROUPS = 512


def describe_columns(value_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, empty, distinct and singleton counts and max length per column, from `count_values` output."""
    counts_df = with_zero_counts(
        value_counts, [{"column_name": column} for column in columns]
    )
    return counts_df.groupBy("column_name").agg(
        F.expr("sum(if(category IS NULL, n_rows, 0)) AS n_null"),
        F.expr("sum(if(category = '', n_rows, 0)) AS n_empty"),
        F.expr("count(category) AS n_categories"),
        F.expr("count(category) FILTER (WHERE n_rows = 1) AS n_singletons"),
        F.expr("max(length(category)) AS max_length"),
    )


def mutual_information(
    value_counts: DataFrame,
    columns: Sequence[str],
    label_col: str,
    classes: Sequence[str],
) -> DataFrame:
    """Compute the mutual information, in nats, between each column's non-missing values and the label.

    `value_counts` is the output of `count_values` grouped by `label_col`. The result is computed as
    H(label) - H(label | value), which needs only aggregations and no join.
    """
    valid_df = value_counts.filter(
        F.col(label_col).isin(*classes) & all_present(["category"])
    )
    counts_df = with_zero_counts(
        valid_df, [{"column_name": column} for column in columns]
    )
    per_value_df = counts_df.groupBy("column_name", "category").agg(
        *_count_per_class(label_col, classes)
    )

    class_count_cols = per_value_df.columns[2:]
    n_rows = f"({' + '.join(class_count_cols)})"
    total_entropy = " + ".join(
        f"if({n} = 0, 0D, {n} * ln({n_rows} / {n}))" for n in class_count_cols
    )
    per_column_df = per_value_df.groupBy("column_name").agg(
        *(F.sum(n).alias(n) for n in class_count_cols),
        F.expr("count(category) AS n_categories"),
        F.expr(f"sum({total_entropy}) AS entropy_left"),
    )
    mutual_info_sql = f"try_divide(greatest({total_entropy} - entropy_left, 0D), {n_rows}) AS mutual_information"
    return per_column_df.selectExpr(
        "column_name", f"{n_rows} AS n_rows", "n_categories", mutual_info_sql
    )


def accuracy_bounds(df: DataFrame, task: Task) -> DataFrame:
    """Return one row with the majority-class baseline accuracy and the maximum attainable accuracy.

    The maximum comes from predicting the most frequent class of each profile (distinct feature combination).
    """
    classes = sorted(task.classes)
    counts_df = count_profiles(task.usable_rows(df), *task.columns)
    profiles_df = (
        counts_df.groupBy(*task.features)
        .agg(*_count_per_class(task.label, classes))
        .drop(*task.features)
    )
    n_rows = " + ".join(profiles_df.columns)
    n_majority = f"greatest(0, {', '.join(profiles_df.columns)})"
    totals_df = profiles_df.selectExpr(
        f"zeroifnull(sum({n_rows})) AS n_rows",
        "count(*) AS n_profiles",
        f"count_if({n_majority} < {n_rows}) AS n_mixed_profiles",
        f"sum({n_majority}) AS n_attainable",
        f"array({', '.join(f'sum({n})' for n in profiles_df.columns)}) AS per_class",
    )
    majority_index = F.expr("int(array_position(per_class, array_max(per_class))) - 1")
    return totals_df.select(
        "n_rows",
        "n_profiles",
        "n_mixed_profiles",
        index_to_string(classes, majority_index).alias("majority_label"),
        F.expr("try_divide(array_max(per_class), n_rows) AS floor_accuracy"),
        F.expr("try_divide(n_attainable, n_rows) AS ceiling_accuracy"),
    )


def estimate_vocabulary_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and approximate distinct count (within a few percent).

    Only sketches and counts are shuffled, never the values themselves.
    """
    # Hash the values first because the sketch ignores empty strings.
    hashed_df = df.selectExpr(
        *(
            f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`)) AS `{name}`"
            for name in columns
        )
    )
    agg_sql = "struct(count(`{0}`) AS n, hll_sketch_agg(`{0}`, {1}) AS sketch) AS `{0}`"
    partial_df = _group_by_sketch_bucket(hashed_df).agg(
        *(F.expr(agg_sql.format(c, _SKETCH_BITS)) for c in columns)
    )
    merge_sql = "array(zeroifnull(sum(`{0}`.n)), hll_sketch_estimate(hll_union_agg(`{0}`.sketch))) AS `{0}`"
    sizes_df = partial_df.selectExpr(*map(merge_sql.format, columns)).unpivot(
        [], list(columns), "column_name", "size"
    )
    return sizes_df.selectExpr(
        "column_name", "size[0] AS n_values", "size[1] AS approx_categories"
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_support: float
) -> DataFrame:
    """Return the values found in at least a `min_support` fraction of rows, with an estimated `n_rows`.

    False positives are possible, but never below half of `min_support`. Each partition emits one fixed-size
    Misra-Gries sketch instead of shuffling its long tail. With k counters the count error is at most 3.5 / k
    of the rows for any distribution; k is chosen to make that a quarter of `min_support`.
    """
    n_counters = ceil(14 / min_support)
    partial_df = _group_by_sketch_bucket(df).agg(
        F.expr(f"approx_top_k_accumulate(`{column}`, {n_counters}) AS sketch"),
        F.count("*").alias("n"),
    )
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n").alias("n"),
    )
    estimates_df = merged_df.selectExpr(
        "n", f"inline(approx_top_k_estimate(sketch, {n_counters}))"
    )
    frequent_df = estimates_df.filter(F.col("count") >= 0.75 * min_support * F.col("n"))
    return frequent_df.select(
        F.col("item").alias(column), F.col("count").alias(WEIGHT_COL)
    )


def _group_by_sketch_bucket(df: DataFrame) -> GroupedData:
    return df.groupBy(F.spark_partition_id() % _SKETCH_GROUPS)


def _count_per_class(label_col: str, classes: Sequence[str]) -> list[Column]:
    """Build one aggregate expression per class that sums its `n_rows`."""
    index = string_to_index(classes, label_col)
    return [
        F.sum(F.when(index == k, F.col(WEIGHT_COL)).otherwise(0)).alias(f"n_{k}")
        for k in range(len(classes))
    ]
