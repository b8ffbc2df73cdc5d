"""Classification metrics as expressions over per-class statistics.

The statistics are an array with one struct per class. Each holds the number of scored rows in that class and in
other classes, the predicted and true positive counts, and the class's total log loss. The array's size does not
depend on the row count, so any number of models, folds or resamples can be evaluated together, one per row.

The functions take the name of the statistics column. Metric names and definitions follow Spark ML's
multiclass evaluator, with ByLabel referring to the first class in the array. A rate of 0/0 is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_STATS_TYPE = "array<struct<label string, n_actual bigint, n_other bigint, n_predicted bigint, n_hits bigint, loss double>>"
MIN_PROBABILITY = 1e-15

# Metrics for a single class `c`.
PRECISION = "c.n_hits / greatest(c.n_predicted, 1)"
RECALL = "c.n_hits / greatest(c.n_actual, 1)"
F1 = "2 * c.n_hits / greatest(c.n_actual + c.n_predicted, 1)"
FALSE_POSITIVE_RATE = "(c.n_predicted - c.n_hits) / greatest(c.n_other, 1)"

# Metrics that are a sum over the classes, divided by the number of rows. Recall weighted by class size is accuracy.
_ROW_AVERAGED_METRICS = {
    "f1": f"c.n_actual * ({F1})",
    "accuracy": "c.n_hits",
    "weightedPrecision": f"c.n_actual * ({PRECISION})",
    "weightedRecall": "c.n_hits",
    "weightedTruePositiveRate": "c.n_hits",
    "weightedFalsePositiveRate": f"c.n_actual * ({FALSE_POSITIVE_RATE})",
    "weightedFMeasure": f"c.n_actual * ({F1})",
    "logLoss": "c.loss",
    "hammingLoss": "c.n_actual - c.n_hits",
}
_BY_LABEL_METRICS = {
    "truePositiveRateByLabel": RECALL,
    "falsePositiveRateByLabel": FALSE_POSITIVE_RATE,
    "precisionByLabel": PRECISION,
    "recallByLabel": RECALL,
    "fMeasureByLabel": F1,
}
_SMALLER_IS_BETTER = (
    "logLoss",
    "hammingLoss",
    "weightedFalsePositiveRate",
    "falsePositiveRateByLabel",
)

METRIC_NAMES = (*_ROW_AVERAGED_METRICS, *_BY_LABEL_METRICS)


def metric(name: str, stats_col: str) -> Column:
    """Return the named metric, or null if no rows were scored. Raise ValueError for an unknown name."""
    return F.expr(_metric_sql(name, stats_col))


def metric_map(names: Sequence[str], stats_col: str) -> Column:
    """Return a map column from metric name to value."""
    entries = (f"'{name}', {_metric_sql(name, stats_col)}" for name in names)
    return F.expr(f"map({', '.join(entries)})")


def n_scored(stats_col: str) -> Column:
    """Return the number of rows that have a prediction."""
    return F.expr(_scored_count_sql(stats_col))


def is_larger_better(name: str) -> bool:
    """Return whether higher values are better: False for losses and false positive rates."""
    _validate_metric_name(name)
    return name not in _SMALLER_IS_BETTER


def row_log_loss(label_col: str) -> Column:
    """Return the log loss of a scored row whose true class is in `label_col`."""
    return F.expr(log_loss(f"int(array_position(labels, `{label_col}`)) - 1"))


def log_loss(label_index: str) -> str:
    """Return the SQL for `row_log_loss`, given an expression for the index of the true class."""
    return f"-ln(greatest(get(probabilities, {label_index}), {MIN_PROBABILITY}D))"


def _validate_metric_name(name: str) -> None:
    if name not in METRIC_NAMES:
        raise ValueError(
            f"unknown metric {name!r}; choose one of {', '.join(METRIC_NAMES)}"
        )


def _scored_count_sql(stats_col: str) -> str:
    return f"aggregate({stats_col}, 0L, (total, c) -> total + c.n_actual)"


def _metric_sql(name: str, stats_col: str) -> str:
    _validate_metric_name(name)
    if name in _BY_LABEL_METRICS:
        return f"if({_scored_count_sql(stats_col)} > 0, transform({stats_col}, c -> {_BY_LABEL_METRICS[name]})[0], NULL)"
    return f"try_divide(aggregate({stats_col}, 0D, (total, c) -> total + {_ROW_AVERAGED_METRICS[name]}), {_scored_count_sql(stats_col)})"
