"""Penalty tuning and feature selection. Only per-fit scores are collected, so the search settings bound driver memory."""

from collections.abc import Sequence
from itertools import groupby
from math import ceil, inf
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bandwright.functions.metrics import is_larger_better, metric, metric_map
from bandwright.functions.sampling import first_sample, is_train_split
from bandwright.learning.training_sets import (
    TrainingResult,
    TrainingSets,
    collect_training_result,
)
from bandwright.model import NoTrainingRowsError, Penalty, Task
from bandwright.operators.counting import count_profiles

# Key of the training set that includes every fold, used for the final refit.
_REFIT_FOLD = -1


def argsort_by_metric(values: Sequence[float | None], metric_name: str) -> list[int]:
    """Return the indices that sort `values` from best to worst. The sort is stable and puts missing values last."""
    sign = -1 if is_larger_better(metric_name) else 1
    return sorted(
        range(len(values)), key=lambda i: inf if values[i] is None else sign * values[i]
    )


class GridScores:
    """Grid search results: each candidate's per-fold and mean scores, and the index of the best candidate."""

    def __init__(self, fold_scores: Sequence[Row], metric_name: str) -> None:
        fits = sorted(fold_scores, key=lambda fit: (fit.grid_pos, fit.fold))
        if not fits:
            raise NoTrainingRowsError
        self.n_rows = sum(fit.n_validation for fit in fits if fit.grid_pos == 0)
        fits_by_candidate = groupby(fits, lambda fit: fit.grid_pos)
        self.per_fold = [
            [fit.metrics[metric_name] for fit in folds]
            for _, folds in fits_by_candidate
        ]
        # A very small dataset may have empty folds, which are excluded from the mean.
        valid_scores = (
            [value for value in values if value is not None] for values in self.per_fold
        )
        self.means = [fmean(values) if values else None for values in valid_scores]
        self.best = argsort_by_metric(self.means, metric_name)[0]


class CrossValidation:
    """K-fold cross-validation and the final refit, sharing a single aggregation of the input rows.

    `profiles` has a `fold` column, which is null for holdout rows. By default, vocabularies and standard
    deviations are computed from all rows, so every held-out row can be scored and candidates share the same
    codes. If `encode_on_all` is false, each fit learns its encoding from its own training rows only.
    """

    def __init__(
        self, profiles: DataFrame, task: Task, folds: int, *, encode_on_all: bool = True
    ) -> None:
        self._folds = folds
        self._sets = TrainingSets(
            profiles.withColumn(
                "held_out", F.expr(f"explode(sequence({_REFIT_FOLD}, {folds - 1}))")
            ),
            task,
            "held_out",
            train="fold <> held_out",
            test=f"coalesce(fold, {_REFIT_FOLD}) = held_out",
            encode=str(encode_on_all),
        )

    def fold_scores(
        self, grid: Sequence[Penalty], metric_names: Sequence[str]
    ) -> DataFrame:
        """Return one row per `grid_pos` and `fold`, with the fold size `n_validation` and a map of `metrics`."""
        return _select_fold_scores(
            self._sets.fit(grid, only=range(self._folds)), metric_names
        )

    def search(self, grid: Sequence[Penalty], metric_name: str) -> GridScores:
        return GridScores(self.fold_scores(grid, [metric_name]).collect(), metric_name)

    def refit(self, penalty: Penalty) -> TrainingResult:
        """Fit on all folds and evaluate on the training and holdout splits."""
        return self._sets.fit_and_measure(penalty, _REFIT_FOLD)

    def search_and_refit(
        self, grid: Sequence[Penalty], metric_name: str
    ) -> tuple[GridScores, TrainingResult]:
        """Search the grid and refit the best candidate. Refits train alongside the folds, halving the data passes."""
        fits = self._sets.fit(grid, with_levels=True)
        scores = GridScores(
            _select_fold_scores(
                fits.filter(f"held_out != {_REFIT_FOLD}"), [metric_name]
            ).collect(),
            metric_name,
        )
        return scores, collect_training_result(
            fits.filter(f"held_out = {_REFIT_FOLD} AND candidate = {scores.best}")
        )


def _select_fold_scores(fits: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    return fits.select(
        F.col("candidate").alias("grid_pos"),
        F.col("held_out").alias("fold"),
        "elastic_net",
        "reg",
        F.col("n_test").alias("n_validation"),
        metric_map(metric_names, "test").alias("metrics"),
    )


def build_nested_samples(
    df: DataFrame, task: Task, key: str, fractions: Sequence[float]
) -> TrainingSets:
    """Build one training set per fraction of the training split, keyed by the fraction's index as `sample`.

    Larger samples contain the smaller ones, and all are evaluated on the same holdout rows.
    """
    is_training = is_train_split(key)
    profiles = count_profiles(
        task.usable_rows(df),
        *task.columns,
        is_training.alias("is_training"),
        F.when(is_training, first_sample(key, fractions)).alias("first_sample"),
    )
    return TrainingSets(
        profiles.withColumn(
            "sample", F.expr(f"explode(sequence(0, {len(fractions) - 1}))")
        ),
        task,
        "sample",
        train="first_sample <= sample",
        test="NOT is_training",
        encode="true",
    )


def successive_halving(
    df: DataFrame,
    task: Task,
    key: str,
    grid: Sequence[Penalty],
    metric_name: str,
    *,
    stages: int = 3,
    factor: int = 3,
) -> list[dict]:
    """Evaluate the full grid on a small sample, then the top 1/`factor` of candidates on `factor` times the rows.

    The last stage uses the full training split and selects one candidate. Returns one record per fit.
    """
    fractions = [factor ** (stage + 1 - stages) for stage in range(stages)]
    samples = build_nested_samples(df, task, key, fractions)
    remaining, trials = list(range(len(grid))), []
    for stage, fraction in enumerate(fractions):
        fits = samples.fit(
            [grid[grid_pos] for grid_pos in remaining], only=[stage]
        ).select(
            "candidate",
            "elastic_net",
            "reg",
            "n_train",
            F.col("n_test").alias("n_validation"),
            metric(metric_name, "test").alias("metric_value"),
        )
        scores = sorted(fits.collect())
        if not scores:
            raise NoTrainingRowsError
        n_selected = 1 if fraction == 1 else ceil(len(remaining) / factor)
        selected = sorted(
            remaining[i]
            for i in argsort_by_metric([s.metric_value for s in scores], metric_name)[
                :n_selected
            ]
        )
        for grid_pos, fit in zip(remaining, scores):
            trial = {
                "stage": stage + 1,
                "share": float(fraction),
                "grid_pos": grid_pos,
                "is_kept": grid_pos in selected,
            }
            trials.append(trial | fit.asDict())
        remaining = selected
    return trials


def forward_selection(df: DataFrame, task: Task, penalty: Penalty) -> list[dict]:
    """Rank the task's features by greedily adding the one that reduces the objective most."""
    training_sets = TrainingSets(df, task)
    selected: list[str] = []
    steps = []
    while remaining := [name for name in task.features if name not in selected]:
        fits = training_sets.fit(
            [penalty],
            feature_lists=[[*selected, name] for name in remaining],
            with_tallies=False,
        )
        scores = fits.select(
            F.element_at("objectives", -1), "candidate", "n_train"
        ).collect()
        if not scores:
            raise NoTrainingRowsError
        objective, best_idx, n_rows = min(scores)
        selected.append(remaining[best_idx])
        steps.append(
            {
                "step": len(selected),
                "feature": selected[-1],
                "n_rows": n_rows,
                "objective": objective,
            }
        )
    return steps
