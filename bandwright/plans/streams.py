"""Queries that replay the logged tables through the streaming jobs and return each job's persisted output.

All jobs except the model swap stop after each chunk and restart from their checkpoints.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bandwright.cars import FEATURE_COLUMNS, PRICE_TASK, DEFAULT_PENALTY
from bandwright.learning.training_sets import fit_model
from bandwright.operators.counting import count_profiles
from bandwright.operators.scoring import score
from bandwright.plans.inputs import Inputs, new_model_folder
from bandwright.sources.folders import new_scratch_path, temporary_folder
from bandwright.streaming.answers import PredictionService
from bandwright.streaming.confusion import StreamingConfusionMatrix
from bandwright.streaming.monitors import BandMonitor, RejectMonitor
from bandwright.streaming.replay import (
    NUM_CHUNKS,
    Replay,
    assign_chunk_by_time,
    run_replays,
)
from bandwright.streaming.training import ContinuousRefit, CsvIngest


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the latest saved model, returning one prediction or rejection per request."""
    inputs = Inputs(spark, data_dir)
    service = PredictionService(spark, new_scratch_path(spark, "answer-service"))
    with _temporary_replay(inputs.requests.select(*service.COLUMNS)) as requests:
        run_replays(
            partial(service.job, models=inputs.models, ranges=inputs.ranges), requests
        )
    return service.read().drop("model_id")


def stream_score_with_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-swap the model in a running streaming query and return each request's prediction and `model_id`.

    The query starts with a model trained on the earliest cars. A second model is trained on all cars while
    the query runs, and is saved while the second chunk of requests is being scored.
    """
    inputs = Inputs(spark, data_dir)
    cars = inputs.usable_cars
    models = new_model_folder(spark)
    models.save(
        fit_model(
            cars.filter(assign_chunk_by_time(cars, "listed_at") == 0),
            PRICE_TASK,
            DEFAULT_PENALTY,
        )
    )
    service = PredictionService(spark, new_scratch_path(spark, "answer-service"))
    with _temporary_replay(inputs.requests.select(*service.COLUMNS)) as requests:
        requests.deliver(0)
        query = service.job(requests.stream, models, inputs.ranges).start()
        try:
            retrained_model = fit_model(cars, PRICE_TASK, DEFAULT_PENALTY)
            query.processAllAvailable()
            requests.deliver(1)
            models.save(retrained_model)
            for chunk_index in range(2, NUM_CHUNKS):
                requests.deliver(chunk_index)
            query.processAllAvailable()
        finally:
            query.stop()
    return service.read()


def stream_band_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by event-time hour and predicted band, including late-arriving requests."""
    inputs = Inputs(spark, data_dir)
    monitor = BandMonitor(spark, new_scratch_path(spark, "band-monitor"))
    with _temporary_replay(inputs.requests.select(*monitor.COLUMNS)) as requests:
        run_replays(partial(monitor.job, model=inputs.model), requests)
    return monitor.read()


def stream_reject_rate_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request rejection rate over six-hour windows that slide every hour."""
    inputs = Inputs(spark, data_dir)
    monitor = RejectMonitor(spark, new_scratch_path(spark, "reject-monitor"))
    with _temporary_replay(inputs.requests.select(*monitor.COLUMNS)) as requests:
        run_replays(partial(monitor.job, model=inputs.model), requests)
    return monitor.read()


def stream_outcome_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming confusion matrix after processing all requests, outcomes, corrections and retractions."""
    inputs = Inputs(spark, data_dir)
    confusion_matrix = StreamingConfusionMatrix(
        spark, new_scratch_path(spark, "live-confusion")
    )
    with _temporary_replay(
        inputs.requests.select(*confusion_matrix.COLUMNS)
    ) as requests, _temporary_replay(inputs.outcomes) as outcomes:
        run_replays(
            partial(confusion_matrix.job, model=inputs.model), requests, outcomes
        )
    return confusion_matrix.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV files as they arrive in the source folder and return the training table."""
    ingest = CsvIngest(spark, new_scratch_path(spark, "csv-ingest"))
    with temporary_folder(spark, "replay") as replay_dir:
        run_replays(
            ingest.job, Replay.of_csv_lines(Inputs(spark, data_dir).lines, replay_dir)
        )
    return ingest.read()


def stream_refit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as cars stream in and return the final model's prediction for each observed feature combination."""
    refit = ContinuousRefit(spark, new_scratch_path(spark, "refit"), PRICE_TASK)
    models = new_model_folder(spark)
    with _temporary_replay(
        Inputs(spark, data_dir).cars.select(*PRICE_TASK.columns)
    ) as cars:
        run_replays(partial(refit.job, penalty=DEFAULT_PENALTY, models=models), cars)
    return score(
        count_profiles(refit.read(), *FEATURE_COLUMNS), models.load()
    ).selectExpr(
        *FEATURE_COLUMNS,
        "n_rows AS n_cars",
        "predicted_label AS predicted_band",
        "confidence"
    )


@contextmanager
def _temporary_replay(rows: DataFrame) -> Iterator[Replay]:
    with temporary_folder(rows.sparkSession, "replay") as replay_dir:
        yield Replay.of_table(rows, replay_dir)
