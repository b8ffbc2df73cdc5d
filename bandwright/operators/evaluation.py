"""Evaluate predictions against true labels. Inputs may be individual rows or pre-aggregated profiles."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwright.functions.metrics import (
    F1,
    FALSE_POSITIVE_RATE,
    PRECISION,
    RECALL,
    metric_map,
    row_log_loss,
)
from bandwright.functions.text import NOT_FOUND, string_to_index, string_array
from bandwright.model import Task
from bandwright.operators.counting import (
    WEIGHT_COL,
    count_profiles,
    row_weight,
    with_zero_counts,
)
from bandwright.operators.lookups import MaterializedTable
from bandwright.operators.scoring import score_by_key

# Probabilities are rounded to this many decimals, and ranked within this many equal-width bins.
_AUC_DECIMALS = 9
_AUC_RANGES = 10_000


def grade(scored: DataFrame, label_col: str) -> DataFrame:
    """Add `actual_label`, `n_rows`, `is_hit` and the log `loss`. The last two are null for rows without a prediction.

    The result is the `eval_df` input to the other functions in this module.
    """
    is_correct = F.col("predicted_label") == F.col(label_col)
    loss = F.when(is_correct.isNotNull(), row_log_loss(label_col))
    return scored.withColumns(
        {
            "actual_label": F.col(label_col),
            WEIGHT_COL: row_weight(scored),
            "is_hit": is_correct,
            "loss": loss,
        }
    )


def tally(
    eval_df: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-class statistics into a `tally` column, per `by` group or globally (see `functions.metrics`)."""
    encoded = eval_df.withColumns(
        {
            prefix: string_to_index(classes, f"{prefix}_label")
            for prefix in ("actual", "predicted")
        }
    )
    stats = encoded.groupBy(*by).agg(
        class_stats_agg(len(classes), WEIGHT_COL).alias("sums")
    )
    labelled = stats.withColumn("classes", string_array(classes))
    return labelled.selectExpr(
        *by, f"{labelled_class_stats_sql('sums', 'classes')} AS tally"
    )


def class_stats_agg(n_classes: int, weight_col: str) -> Column:
    """Build the aggregate for per-class statistics from `loss` and the class index columns `actual` and `predicted`."""
    per_class = (f"""struct(
            zeroifnull(sum(if(actual = {k} AND predicted <> {NOT_FOUND}, {weight_col}, 0))) AS n_actual,
            zeroifnull(sum(if(actual <> {k} AND predicted <> {NOT_FOUND}, {weight_col}, 0))) AS n_other,
            zeroifnull(sum(if(predicted = {k}, {weight_col}, 0))) AS n_predicted,
            zeroifnull(sum(if(predicted = {k} AND actual = {k}, {weight_col}, 0))) AS n_hits,
            zeroifnull(sum(if(actual = {k}, {weight_col} * loss, 0D))) AS loss
        )""" for k in range(n_classes))
    return F.expr(f"array({', '.join(per_class)})")


def labelled_class_stats_sql(stats_col: str, classes_col: str) -> str:
    """Return SQL that labels the `class_stats_agg` result in `stats_col` with the class names in `classes_col`."""
    fields = (
        f"{stats_col}[k].{name} AS {name}"
        for name in ("n_actual", "n_other", "n_predicted", "n_hits", "loss")
    )
    return f"transform({classes_col}, (label, k) -> struct(label AS label, {', '.join(fields)}))"


def metric_report(
    eval_df: DataFrame, classes: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    """Return one row per `metric_name` with its `metric_value`. Unknown metric names raise an error."""
    metrics = metric_map(metric_names, "tally")
    return tally(eval_df, classes).select(
        F.explode(metrics).alias("metric_name", "metric_value")
    )


def class_report(eval_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return counts and metrics for each class, including classes absent from the data."""
    class_stats = tally(eval_df, classes).select(F.explode("tally").alias("c"))
    return class_stats.selectExpr(
        "c.label AS class_label",
        "c.n_actual",
        "c.n_predicted",
        "c.n_hits",
        f"{PRECISION} AS precision",
        f"{RECALL} AS recall",
        f"{F1} AS f1",
        f"{FALSE_POSITIVE_RATE} AS false_positive_rate",
    )


def confusion_counts(eval_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the confusion matrix as `n_rows` per `actual_label` and `predicted_label`, including zero counts."""
    label_cols = ("actual_label", "predicted_label")
    cells = [dict(zip(label_cols, labels)) for labels in product(classes, repeat=2)]
    return count_profiles(
        with_zero_counts(eval_df.select(*label_cols, WEIGHT_COL), cells), *label_cols
    )


def accuracy_and_loss(
    eval_df: DataFrame, by: Sequence[str], always: Sequence[dict] = ()
) -> DataFrame:
    """Return the scored row count (`n_rows`), `accuracy` and mean `log_loss` per group.

    The groups in `always` are reported even if they have no rows.
    """
    padded = with_zero_counts(eval_df.select(*by, WEIGHT_COL, "is_hit", "loss"), always)
    n_scored_sql = "sum(if(is_hit IS NULL, 0, n_rows))"
    return padded.groupBy(*by).agg(
        F.expr(f"{n_scored_sql} AS n_rows"),
        F.expr(f"try_divide(sum(if(is_hit, n_rows, 0)), {n_scored_sql}) AS accuracy"),
        F.expr(f"try_divide(sum(n_rows * loss), {n_scored_sql}) AS log_loss"),
    )


def slice_report(eval_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `accuracy_and_loss` for each `column_name` and non-null value (`category`) of the given columns."""
    slices = eval_df.unpivot(
        [WEIGHT_COL, "is_hit", "loss"], list(columns), "column_name", "category"
    )
    return accuracy_and_loss(
        slices.filter("category IS NOT NULL"), ["column_name", "category"]
    )


def compare_models(df: DataFrame, history: DataFrame, task: Task) -> DataFrame:
    """Compute `accuracy_and_loss` for every model in a model folder's history, in a single pass over `df`.

    `is_best` flags the most accurate model, or the earliest on ties. The windows hold only one narrow row per model.
    """
    model_indices = history.select(
        "model_id", F.row_number().over(Window.orderBy("model_id")).alias("number")
    )
    models = MaterializedTable(history.join(model_indices, "model_id"))
    model_index = F.explode(F.sequence(F.lit(1), F.lit(max(models.n_rows, 1))))
    profiles = count_profiles(task.usable_rows(df), *task.columns).withColumn(
        "number", model_index
    )
    metrics = accuracy_and_loss(
        grade(score_by_key(profiles, models.rows, "number", task), task.label),
        ["number"],
    )
    metadata = models.rows.select(
        "number", "model_id", "saved_at", "elastic_net", "reg"
    )
    report = metadata.join(metrics, "number", "left").drop("number")
    has_accuracy = F.col("accuracy").isNotNull()
    rank = F.row_number().over(
        Window.partitionBy(has_accuracy).orderBy(
            F.desc("accuracy"), "saved_at", "model_id"
        )
    )
    return report.withColumn("is_best", has_accuracy & (rank == 1)).fillna(
        {WEIGHT_COL: 0}
    )


def calibration(eval_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the mean predicted probability and observed frequency per class and probability bin."""
    probability_bin = F.expr(
        f"int(least({n_bins - 1}, floor({n_bins} * probability))) AS probability_bin"
    )
    return (
        _explode_one_vs_rest(eval_df)
        .groupBy("class_label", probability_bin)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows * probability) / sum(n_rows) AS mean_probability"),
            F.expr("sum(if(is_positive, n_rows, 0)) / sum(n_rows) AS observed_share"),
        )
    )


def roc_auc(eval_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per class; null unless the class has both positive and negative rows.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting half. Instead of generating
    pairs, a cumulative sum counts the negatives ranked below each positive. It is computed first within narrow
    probability bins and then across bins, so both windows stay small enough for a single task.
    """
    one_vs_rest = with_zero_counts(
        _explode_one_vs_rest(eval_df), [{"class_label": label} for label in classes]
    )
    per_score = one_vs_rest.groupBy(
        "class_label", F.round("probability", _AUC_DECIMALS).alias("probability")
    ).agg(
        F.expr("sum(if(is_positive, n_rows, 0)) AS n_positive"),
        F.expr("sum(if(is_positive, 0, n_rows)) AS n_negative"),
    )
    per_score = per_score.selectExpr(
        "*",
        f"floor(probability * {_AUC_RANGES}) AS range",
        "n_positive / 2 * n_negative AS wins",
    )
    per_bin = _merge_ordered_partials(
        per_score, ["class_label", "range"], order="probability"
    )
    return _merge_ordered_partials(per_bin, ["class_label"], order="range").selectExpr(
        "class_label",
        "n_positive",
        "n_negative",
        "try_divide(wins, double(n_positive) * n_negative) AS auc",
    )


def bootstrap_intervals(
    eval_df: DataFrame,
    classes: Sequence[str],
    metric_names: Sequence[str],
    *,
    level: float = 0.95,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return each metric's point `estimate` and percentile bootstrap confidence interval.

    Resampling rows with replacement only changes the confusion matrix counts, which are multinomial.
    Sampling those counts directly is equivalent, and its cost is independent of the row count.
    """
    if "logLoss" in metric_names:
        raise ValueError(
            "logLoss does not follow from confusion counts, so it cannot be resampled from them"
        )

    def resample_counts(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by(
            [("actual_label", "ascending"), ("predicted_label", "ascending")]
        )
        counts = cells["n_rows"].to_numpy()
        samples = np.random.default_rng(seed).multinomial(
            counts.sum(), counts / max(counts.sum(), 1), resamples
        )
        return cells.drop_columns("n_rows").append_column(
            "counts", pa.array(np.vstack([counts, samples]).T.tolist())
        )

    # The single group has one row per confusion matrix cell. Resample 0 holds the observed counts.
    schema = "actual_label string, predicted_label string, counts array<bigint>"
    cell_counts = (
        confusion_counts(eval_df, classes)
        .groupBy(F.lit(True))
        .applyInArrow(resample_counts, schema)
    )
    resampled = cell_counts.selectExpr(
        "*", "posexplode(counts) AS (resample, n_rows)", "0D AS loss"
    )
    metrics = F.explode(metric_map(metric_names, "tally")).alias("metric_name", "value")
    metric_values = tally(resampled, classes, by=["resample"]).select(
        "resample", metrics
    )
    return metric_values.groupBy("metric_name").agg(
        F.expr("max(value) FILTER (WHERE resample = 0) AS estimate"),
        F.expr(
            f"percentile(value, {(1 - level) / 2}D) FILTER (WHERE resample > 0) AS lower_end"
        ),
        F.expr(
            f"percentile(value, {(1 + level) / 2}D) FILTER (WHERE resample > 0) AS upper_end"
        ),
    )


def _explode_one_vs_rest(eval_df: DataFrame) -> DataFrame:
    """Explode each scored row into one row per `class_label`, with its `probability` and an `is_positive` flag."""
    per_class = F.inline(F.arrays_zip("labels", "probabilities")).alias(
        "class_label", "probability"
    )
    exploded = eval_df.select("actual_label", WEIGHT_COL, per_class)
    return exploded.selectExpr(
        "class_label",
        "probability",
        WEIGHT_COL,
        "actual_label = class_label AS is_positive",
    )


def _merge_ordered_partials(
    partials: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Merge partial AUC counts by `keys`, adding each partial's positives times all preceding negatives to `wins`."""
    negatives_below = F.sum("n_negative").over(
        Window.partitionBy(*keys).orderBy(order)
    ) - F.col("n_negative")
    return (
        partials.withColumn("n_below", negatives_below)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n_positive) AS n_positive"),
            F.expr("sum(n_negative) AS n_negative"),
            F.expr("sum(wins + double(n_positive) * n_below) AS wins"),
        )
    )
