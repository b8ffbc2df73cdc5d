"""Hyperparameter tuning and feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwright.cars import (
    BANDS,
    CANDIDATE_FEATURES,
    PRICE_TASK,
    DEFAULT_NUM_FOLDS,
    DEFAULT_PARAM_GRID,
    DEFAULT_METRIC,
    DEFAULT_PENALTY,
)
from bandwright.functions.metrics import METRIC_NAMES
from bandwright.functions.sampling import assign_fold
from bandwright.jobs.resumable_search import ResumableSearch
from bandwright.learning.tuning import (
    CrossValidation,
    GridScores,
    forward_selection,
    successive_halving,
)
from bandwright.model import Task, penalty_grid
from bandwright.operators.counting import count_profiles
from bandwright.plans.inputs import Inputs, new_model_folder
from bandwright.sources.folders import new_scratch_path
from bandwright.sources.tables import create_local_df

_WIDE_GRID = penalty_grid(
    (0, 0.25, 0.5, 0.75, 1), (1e-5, 3e-5, 1e-4, 3e-4, 1e-3, 3e-3, 0.01, 0.03, 0.1)
)


def cv_grid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold recall of every candidate in the default grid, flagging the best candidate."""
    scores = _cross_validate_without_holdout(
        Inputs(spark, data_dir).usable_cars
    ).search(DEFAULT_PARAM_GRID, DEFAULT_METRIC)
    records = [
        {
            "grid_pos": i,
            **penalty._asdict(),
            "fold_recalls": recalls,
            "mean_recall": mean,
            "is_best": i == scores.best,
        }
        for i, (penalty, recalls, mean) in enumerate(
            zip(DEFAULT_PARAM_GRID, scores.per_fold, scores.means)
        )
    ]
    schema = (
        "grid_pos int, elastic_net double, reg double, n_usable bigint, "
        "fold_recalls array<double>, mean_recall double, is_best boolean"
    )
    return create_local_df(
        spark, [record | {"n_usable": scores.n_rows} for record in records], schema
    )


def grid_winner_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate for each of the fourteen metrics, to show whether the choice of metric matters."""
    fold_scores = (
        _cross_validate_without_holdout(Inputs(spark, data_dir).usable_cars)
        .fold_scores(DEFAULT_PARAM_GRID, METRIC_NAMES)
        .collect()
    )
    records = []
    for metric in METRIC_NAMES:
        scores = GridScores(fold_scores, metric)
        best_candidate = {
            "grid_pos": scores.best,
            **DEFAULT_PARAM_GRID[scores.best]._asdict(),
        }
        records.append(
            {
                "metric_name": metric,
                **best_candidate,
                "mean_value": scores.means[scores.best],
            }
        )
    schema = "metric_name string, grid_pos int, elastic_net double, reg double, mean_value double"
    return create_local_df(spark, records, schema)


def tune_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a grid search halfway, resume it, and return the log loss per candidate and fold."""
    cars_df = Inputs(spark, data_dir).cars
    search_path = new_scratch_path(spark, "search")

    def create_search() -> ResumableSearch:
        return ResumableSearch(
            cars_df,
            PRICE_TASK,
            "car_id",
            DEFAULT_PARAM_GRID,
            "logLoss",
            DEFAULT_NUM_FOLDS,
            search_path,
        )

    create_search().run(max_candidates=len(DEFAULT_PARAM_GRID) // 2)
    resumed_search = create_search()
    best_grid_pos = resumed_search.finish(new_model_folder(spark))
    report_df = (
        resumed_search.scores()
        .withColumn("log_loss", F.col("metrics")["logLoss"])
        .drop("metrics")
    )
    return report_df.withColumn("is_best", F.col("grid_pos") == best_grid_pos)


def tune_with_early_dropping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run successive halving over 45 candidates and return one row per trial.

    Each stage prunes the worst two thirds of the candidates and then triples the sample size.
    """
    trials = successive_halving(
        Inputs(spark, data_dir).cars, PRICE_TASK, "car_id", _WIDE_GRID, "logLoss"
    )
    schema = (
        "stage int, share double, grid_pos int, elastic_net double, reg double, "
        "n_train bigint, n_validation bigint, metric_value double, is_kept boolean"
    )
    report_df = create_local_df(spark, trials, schema).withColumnRenamed(
        "metric_value", "log_loss"
    )
    return report_df.withColumn("is_best", F.expr("is_kept AND share = 1"))


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six candidate features by greedy forward selection."""
    task = Task("buying", BANDS, CANDIDATE_FEATURES)
    steps = forward_selection(Inputs(spark, data_dir).cars, task, DEFAULT_PENALTY)
    report_df = create_local_df(
        spark, steps, "step int, feature string, n_rows bigint, objective double"
    )
    return report_df.withColumnRenamed("n_rows", "n_cars")


def _cross_validate_without_holdout(usable_cars_df: DataFrame) -> CrossValidation:
    """Set up cross-validation on all usable cars, with no holdout split."""
    profiles_df = count_profiles(
        usable_cars_df,
        *PRICE_TASK.columns,
        assign_fold("car_id", DEFAULT_NUM_FOLDS).alias("fold")
    )
    return CrossValidation(profiles_df, PRICE_TASK, DEFAULT_NUM_FOLDS)
