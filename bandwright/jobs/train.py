"""The training job: split, tune by cross-validation, refit the best candidate, save it and report on it."""

import logging
from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from bandwright.cars import BANDS, CANDIDATE_FEATURES
from bandwright.concurrency import map_concurrently
from bandwright.functions.sampling import split_counts, assign_training_fold
from bandwright.learning.newton import MAX_ITERATIONS, TOLERANCE
from bandwright.learning.training_sets import TrainingResult
from bandwright.learning.tuning import CrossValidation
from bandwright.model import NoTrainingRowsError
from bandwright.operators.counting import count_profiles
from bandwright.settings import InvalidSettings, TrainingSettings
from bandwright.sources.csv_files import read_csv_folder
from bandwright.sources.folders import materialize
from bandwright.sources.models import ModelFolder
from bandwright.sources.spark_ml import save_pipeline
from bandwright.sources.tables import create_local_df

log = logging.getLogger(__name__)

_RUN_REPORT_SCHEMA = (
    "run_name string, is_valid boolean, n_usable bigint, elastic_net double, reg double, "
    "holdout_metric double, problems array<string>"
)


def train_from_csv(
    spark: SparkSession,
    csv_folder: str,
    settings: TrainingSettings,
    model_folder: str,
    publish_path: str | None = None,
) -> TrainingResult:
    """Train on a folder of CSV files and save the best model as the active one in `model_folder`.

    If `publish_path` is set, also overwrite the model there, in Spark ML's saved-pipeline format.
    """
    result = train(read_csv_folder(spark, csv_folder), settings, model_folder)
    if publish_path:
        save_pipeline(spark, result.model, publish_path)
        log.info("published the model in %s", publish_path)
    return result


def train(
    df: DataFrame, settings: TrainingSettings, model_folder: str, key: str | None = None
) -> TrainingResult:
    """Train on any table of labelled cars. With a `key` column, the split depends on that column alone."""
    usable_df = settings.task.usable_rows(df)
    columns = settings.task.columns
    if key:
        profiles = count_profiles(
            usable_df, *columns, assign_training_fold(key, settings.folds).alias("fold")
        )
    else:
        profiles = split_counts(count_profiles(usable_df, *columns), settings.folds)
    return _tune_and_save(profiles, settings, model_folder)


def get_training_params(
    result: TrainingResult, settings: TrainingSettings
) -> dict[str, float | bool]:
    """Return the parameters used to fit and select the best model. The metric appears as `selected_by_<metric>`."""
    return {
        "elastic_net": result.model.elastic_net,
        "reg": result.model.reg,
        "fit_intercept": True,
        "tolerance": TOLERANCE,
        "max_iterations": MAX_ITERATIONS,
        "iterations": result.n_iterations,
        "is_converged": result.is_converged,
        "folds": settings.folds,
        "candidates": len(settings.grid),
        f"selected_by_{settings.metric}": True,
    }


def train_configured_runs(
    runs: DataFrame, cars: DataFrame, models_root: str
) -> DataFrame:
    """Train one model per valid row of the settings table `runs`, and report on every row.

    All settings are validated first. The valid runs then share a single scan of `cars`.
    """
    spark = cars.sparkSession
    valid_runs, report = {}, []
    for run in runs.collect():
        try:
            valid_runs[run.run_name] = TrainingSettings.from_text(
                elastic_nets=run.elastic_net_params,
                regs=run.reg_params,
                metric=run.metric_name,
                folds=run.fold_count,
                features=run.feature_cols,
            )
        except InvalidSettings as error:
            log.warning("run %r is skipped: %s", run.run_name, error)
            report.append(
                {
                    "run_name": run.run_name,
                    "is_valid": False,
                    "problems": error.problems,
                }
            )
    if valid_runs:
        profiles = _count_profiles_for_runs(cars, valid_runs)
        report += map_concurrently(
            spark,
            lambda name: _train_run(profiles, name, valid_runs[name], models_root),
            valid_runs,
        )
    return create_local_df(spark, report, _RUN_REPORT_SCHEMA)


def run_model_folder(models_root: str, run_name: str) -> str:
    """Return the model folder of a configured run. The name is URL-encoded to prevent path traversal."""
    return f"{models_root}/run-{quote(run_name, safe='')}"


def _count_profiles_for_runs(
    cars: DataFrame, runs: Mapping[str, TrainingSettings]
) -> DataFrame:
    features = [
        name
        for name in CANDIDATE_FEATURES
        if any(name in run.features for run in runs.values())
    ]
    fold_counts = sorted({run.folds for run in runs.values()})
    fold_cols = [
        assign_training_fold("car_id", count).alias(f"fold_of_{count}")
        for count in fold_counts
    ]
    return materialize(
        count_profiles(
            cars.filter(cars.buying.isin(*BANDS)), "buying", *features, *fold_cols
        )
    )


def _train_run(
    profiles: DataFrame, name: str, settings: TrainingSettings, models_root: str
) -> dict:
    record = {"run_name": name, "is_valid": True}
    profiles = settings.task.usable_rows(profiles).withColumnRenamed(
        f"fold_of_{settings.folds}", "fold"
    )
    try:
        result = _tune_and_save(profiles, settings, run_model_folder(models_root, name))
    except NoTrainingRowsError as error:
        log.warning("run %r saves no model: %s", name, error)
        n_usable = profiles.selectExpr("coalesce(sum(n_rows), 0)").first()[0]
        return record | {"n_usable": n_usable, "problems": [str(error)]}
    return record | {
        "n_usable": result.n_train + result.n_holdout,
        "elastic_net": result.model.elastic_net,
        "reg": result.model.reg,
        "holdout_metric": result.holdout[settings.metric],
        "problems": [],
    }


def _tune_and_save(
    profiles: DataFrame, settings: TrainingSettings, model_folder: str
) -> TrainingResult:
    cross_validation = CrossValidation(
        profiles, settings.task, settings.folds, encode_on_all=settings.encode_on_all
    )
    scores, result = cross_validation.search_and_refit(settings.grid, settings.metric)
    penalty = settings.grid[scores.best]
    log.info(
        "chose %s: mean %s of %s over the folds",
        penalty,
        settings.metric,
        scores.means[scores.best],
    )
    log.info(
        "parameters of the model chosen by %s: %s",
        settings.metric,
        get_training_params(result, settings),
    )
    ModelFolder(profiles.sparkSession, model_folder).save(result.model)
    return result
