"""Fit anywhere from one model to millions with a single pass over the input rows.

All inputs are categorical, so rows with the same features and label can be aggregated into one weighted row,
called a cell. Fitting on cells is exactly equivalent to fitting on the original rows, so later stages read only
the cells. They are encoded, fitted and evaluated in blocks distributed across the cluster, using the same method
for one training set of any size or a million small ones.
"""

import logging
from collections.abc import Collection, Hashable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bandwright.functions.metrics import METRIC_NAMES, log_loss, metric_map
from bandwright.functions.text import NOT_FOUND, string_array
from bandwright.learning.encoded_sets import ROLES, EncodedSets
from bandwright.learning.newton import (
    EACH_BLOCK,
    MAX_ITERATIONS,
    NO_INTERCEPT,
    minimise,
)
from bandwright.model import MODEL_COLUMNS, Model, NoTrainingRowsError, Penalty, Task
from bandwright.operators.counting import WEIGHT_COL, row_weight
from bandwright.operators.evaluation import labelled_class_stats_sql, class_stats_agg
from bandwright.operators.scoring import softmax_regression

log = logging.getLogger(__name__)

# Key of the single training set used when no key column is given.
DEFAULT_SET_ID = 0


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its training and holdout metrics."""

    model: Model
    n_iterations: int
    is_converged: bool
    n_train: int
    n_holdout: int
    train: dict[str, float | None]
    holdout: dict[str, float | None]


class TrainingSets:
    """A collection of training sets, pre-aggregated and ready for fitting.

    `df` holds raw rows or pre-aggregated profiles; rows that are invalid for the task are dropped. `key` names the
    non-null column that identifies each set; if omitted, there is a single set. Three SQL predicates define each
    row's role: the model is fitted on `train` and evaluated on `test`, and its vocabularies and standard
    deviations come from the training rows plus those matching `encode`. If `min_rows` is set, sets with fewer
    training rows or only one class are dropped.
    """

    def __init__(
        self,
        df: DataFrame,
        task: Task,
        key: str | None = None,
        *,
        train: str = "true",
        test: str = "false",
        encode: str = "false",
        min_rows: int = 0,
    ) -> None:
        self._task = task
        self._key = key or "training_set"
        role_conditions = zip(ROLES, (f"({train}) OR ({encode})", train, test))
        cells = (
            task.usable_rows(df)
            .withColumn(WEIGHT_COL, row_weight(df))
            .groupBy(
                (F.col(key) if key else F.lit(DEFAULT_SET_ID)).alias("set"),
                *task.columns,
            )
            .agg(
                *(
                    F.expr(f"sum(if({condition}, {WEIGHT_COL}, 0)) AS {role}")
                    for role, condition in role_conditions
                )
            )
        )
        self._encoded = EncodedSets(cells, task, min_rows)
        # Number of coefficients per class, including the intercept.
        self._width = len(task.features) + 1

    def fit(
        self,
        penalties: Sequence[Penalty],
        *,
        feature_lists: Sequence[Sequence[str]] | None = None,
        only: Collection[Hashable] | None = None,
        with_levels: bool = False,
        with_tallies: bool = True,
    ) -> DataFrame:
        """Fit each feature list (default: the task's) with each penalty on all sets, or on those listed in `only`.

        Each result row has the set's key, its row counts per role (`n_encode`, `n_train`, `n_test`), the `candidate`
        index, the `MODEL_SCHEMA` columns, `label_sizes` (training rows per label), `objectives` (the full objective
        history), `is_converged`, and the per-class statistics `train` and `test`. Model columns are null for sets
        with no training rows. Vocabularies can be large and are not needed to compare fits, so they are included
        only if `with_levels` is set. If any fits do not converge, their count is also logged as a warning.
        """
        task, encoded = self._task, self._encoded
        feature_indices = [
            list(map(task.features.index, features))
            for features in feature_lists or [task.features]
        ]
        candidates = list(product(feature_indices, penalties))
        sets = (
            encoded.sets.rows
            if only is None
            else encoded.sets.rows.filter(F.col("set").isin(*only))
        )
        bytes_per_sum = 8 * (len(task.classes) * self._width + 4) ** 2
        n_partial_sums = encoded.sets.measures["n_blocks"] * len(candidates)
        fits, n_unconverged = minimise(
            self._starts(sets, candidates),
            encoded.blocks,
            n_partial_sums * bytes_per_sum,
        )
        if n_unconverged:
            log.warning(
                "%d fits had not converged at the limit of %d iterations",
                n_unconverged,
                MAX_ITERATIONS,
            )

        results = (
            encoded.described(with_levels).drop("n_train", "n_blocks").join(fits, "set")
        )
        columns = [f"set AS `{self._key}`", *ROLES, "candidate", "elastic_net", "reg"]
        if with_tallies:
            results = results.join(self._tallies(fits), ["set", "candidate"], "left")
        trained_classes = F.expr(
            "filter(sequence(0, size(classes) - 1), k -> class_sizes[k] > 0)"
        )
        return results.withColumns(
            {"learned": trained_classes, "names": string_array(task.features)}
        ).selectExpr(
            *columns,
            *(
                f"if(n_train > 0, {expr}, NULL) AS {name}"
                for name, expr in self._outputs(with_tallies)
            ),
        )

    def fit_and_measure(
        self, penalty: Penalty, key: Hashable = DEFAULT_SET_ID
    ) -> TrainingResult:
        """Fit one set, log its training and holdout metrics, and return them with the model."""
        return collect_training_result(
            self.fit([penalty], only=[key], with_levels=True)
        )

    def _starts(
        self, sets: DataFrame, candidates: Sequence[tuple[list[int], Penalty]]
    ) -> DataFrame:
        """Initialise one fit per set and candidate, with log class priors as intercepts. Unused features get scale 0."""
        candidate_structs = ", ".join(
            f"struct({i} AS candidate, array({', '.join(map(str, feature_indices))}) AS used, "
            f"{float(penalty.elastic_net)!r}D AS elastic_net, {float(penalty.reg)!r}D AS reg)"
            for i, (feature_indices, penalty) in enumerate(candidates)
        )
        coefficients = ", ".join(
            f"ifnull(ln(try_divide(get(class_sizes, {k}), n_train)), {NO_INTERCEPT}D)"
            + ", 0D" * (self._width - 1)
            for k in range(len(self._task.classes))
        )
        return sets.selectExpr("*", f"inline(array({candidate_structs}))").selectExpr(
            *("set", "candidate", "used", "n_train", "n_blocks", "elastic_net", "reg"),
            "transform(deviations, (d, i) -> if(d > 0 AND array_contains(used, i), 1 / d, 0D)) AS scales",
            f"array({coefficients}) AS coefficients",
        )

    def _tallies(self, fits: DataFrame) -> DataFrame:
        """Score each cell with every fit of its set, and aggregate train and test statistics by class code."""
        width = self._width
        feature_indices = range(self._width - 1)
        class_offsets = range(0, len(self._task.classes) * width, width)
        terms = f"transform(coefficients, (value, at) -> value * if(at % {width} = 0, 1, scales[at % {width} - 1]))"
        models = fits.selectExpr(
            "set", "candidate", "used", f"{terms} AS terms", EACH_BLOCK
        )
        cells = self._encoded.blocks.join(models, ["set", "block"]).selectExpr(
            "*", "explode(cells) AS cell"
        )
        code_exprs = (
            f"if(array_contains(used, {i}), zeroifnull(get(cell, {i + 3})), 0) AS code_{i}"
            for i in feature_indices
        )
        scored = softmax_regression(
            cells.selectExpr("set", "candidate", "cell", "terms", *code_exprs),
            intercepts=[
                f"zeroifnull(get(terms, {offset}))" for offset in class_offsets
            ],
            slopes=[
                [
                    f"zeroifnull(get(terms, {offset + 1 + i}))"
                    for offset in class_offsets
                ]
                for i in feature_indices
            ],
        )
        predictions = scored.selectExpr(
            *(
                "set",
                "candidate",
                "cell[0] AS actual",
                "cell[1] AS n_train",
                "cell[2] AS n_test",
            ),
            f"ifnull(prediction, {NOT_FOUND}) AS predicted",
            f"if(isnull(prediction), NULL, {log_loss('int(cell[0])')}) AS loss",
        )
        split_aggs = (
            class_stats_agg(len(class_offsets), f"n_{split}").alias(split)
            for split in ("train", "test")
        )
        return predictions.groupBy("set", "candidate").agg(*split_aggs)

    def _outputs(self, with_tallies: bool) -> list[tuple[str, str]]:
        """Return the result columns as (name, SQL) pairs. `learned` holds the codes of classes with training rows."""
        intercept = f"coefficients[k * {self._width}]"
        mean_intercept = (
            f"aggregate(learned, 0D, (total, k) -> total + {intercept}) / size(learned)"
        )
        feature_struct = (
            "struct(names[i] AS name, levels[i] AS levels, deviations[i] AS deviation, "
            f"transform(learned, k -> coefficients[k * {self._width} + 1 + i]) AS weights, tables[i] AS levels_table)"
        )
        return [
            ("labels", "transform(learned, k -> classes[k])"),
            ("intercepts", f"transform(learned, k -> {intercept} - {mean_intercept})"),
            ("features", f"transform(used, i -> {feature_struct})"),
            ("label_sizes", "transform(learned, k -> class_sizes[k])"),
            ("objectives", "objectives"),
            ("is_converged", "is_converged"),
            *(
                (split, labelled_class_stats_sql(split, "classes"))
                for split in ("train", "test")
                if with_tallies
            ),
        ]


def fit_model(df: DataFrame, task: Task, penalty: Penalty) -> Model:
    """Fit one model on all usable rows."""
    return Model.from_row(
        _collect_single_fit(
            TrainingSets(df, task).fit([penalty], with_levels=True, with_tallies=False)
        )
    )


def collect_training_result(fits: DataFrame) -> TrainingResult:
    """Collect the single row of `fits` and log its training and holdout metrics."""
    metrics = (
        metric_map(METRIC_NAMES, split).alias(split) for split in ("train", "test")
    )
    fit = _collect_single_fit(
        fits,
        F.expr("size(objectives) - 1"),
        "is_converged",
        "n_train",
        "n_test",
        *metrics,
    )
    result = TrainingResult(Model.from_row(fit), *fit[len(MODEL_COLUMNS) :])
    penalty = Penalty(fit.elastic_net, fit.reg)
    log.info("%s on %d training rows: %s", penalty, result.n_train, result.train)
    log.info("%s on %d held-out rows: %s", penalty, result.n_holdout, result.holdout)
    return result


def _collect_single_fit(fits: DataFrame, *extra_cols: str | Column) -> Row:
    rows = fits.select(*MODEL_COLUMNS, *extra_cols).collect()
    if not rows or not rows[0].labels:
        raise NoTrainingRowsError
    return rows[0]
