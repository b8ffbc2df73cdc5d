"""Test exactly-once processing in the streaming jobs with duplicates, late data and restarts."""

import os
from dataclasses import replace
from datetime import datetime
from itertools import count

import pytest

from bandwright.cars import PRICE_TASK, DEFAULT_PENALTY
from bandwright.limits import BROADCAST_BYTES
from bandwright.operators.requests import answer_requests
from bandwright.sources.csv_files import read_csv_lines
from bandwright.sources.tables import SCHEMAS
from bandwright.streaming.answers import PredictionService
from bandwright.streaming.confusion import StreamingConfusionMatrix
from bandwright.streaming.monitors import BandMonitor, RejectMonitor
from bandwright.streaming.running import run_available_now, file_stream, parquet_stream
from bandwright.streaming.training import ContinuousRefit, CsvIngest
from tests.samples import ECHO_MODEL, PRICE_RANGES, make_car, make_outcome, request
from tests.support import make_df, sorted_rows, stop_before_commit, write_rows


class Inbox:
    """Input directory that feeds a Parquet streaming source for one table."""

    def __init__(self, spark, base_dir, table):
        self._folder = base_dir / table
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = parquet_stream(spark, str(self._folder), SCHEMAS[table])

    def deliver(self, *rows):
        path = self._folder / f"{next(self._numbers)}.parquet"
        write_rows(path, self._table, list(rows))
        return path


@pytest.fixture
def requests(spark, tmp_path):
    return Inbox(spark, tmp_path, "price_requests")


def test_first_prediction_is_preserved_across_restart_and_model_update(
    spark, requests, folder, models
):
    service = PredictionService(spark, folder)
    job = service.job(
        requests.stream, models, make_df(spark, "price_ranges", PRICE_RANGES)
    )
    models.save(ECHO_MODEL)
    requests.deliver(request(1), request(1), request(2, doors=""))
    run_available_now(job)

    models.save(replace(ECHO_MODEL, labels=ECHO_MODEL.labels[::-1]))
    requests.deliver(request(1), request(2, doors=""), request(3))
    with stop_before_commit("answers"):
        run_available_now(job)
    run_available_now(job)

    predictions = sorted_rows(
        service.read(), "request_id", "status", "predicted_band", "model_id"
    )
    assert predictions == [
        (1, "ok", "low", 1),
        (2, "missing", None, 1),
        (3, "ok", "vhigh", 2),
    ]


def test_model_saved_mid_batch_takes_effect_in_next_batch(
    spark, requests, folder, models, monkeypatch
):
    def save_model_then_predict(*args, **kwargs):
        models.save(replace(ECHO_MODEL, labels=ECHO_MODEL.labels[::-1]))
        return answer_requests(*args, **kwargs)

    monkeypatch.setattr(
        "bandwright.streaming.answers.answer_requests", save_model_then_predict
    )
    service = PredictionService(spark, folder)
    models.save(ECHO_MODEL)
    for request_id in (1, 2):
        requests.deliver(request(request_id))
        run_available_now(
            service.job(
                requests.stream, models, make_df(spark, "price_ranges", PRICE_RANGES)
            )
        )
    assert sorted_rows(service.read(), "request_id", "predicted_band", "model_id") == [
        (1, "low", 1),
        (2, "vhigh", 2),
    ]


def test_late_request_is_counted_in_its_event_time_window(
    spark, requests, folder, configured
):
    window_start = datetime(2025, 1, 1, 9)
    on_time = request(1, datetime(2025, 1, 1, 10), requested_at=window_start)
    monitor = BandMonitor(spark, folder)
    with configured({BROADCAST_BYTES.key: 0}):
        for rows in (
            [on_time],
            [
                on_time,
                request(
                    2,
                    datetime(2026, 1, 1),
                    requested_at=window_start.replace(minute=59),
                ),
            ],
        ):
            requests.deliver(*rows)
            run_available_now(monitor.job(requests.stream, ECHO_MODEL))
    assert sorted_rows(monitor.read()) == [(window_start, "low", 2, 1)]


def test_replaying_committed_batch_is_idempotent(spark, requests, folder, tmp_path):
    monitor = RejectMonitor(spark, folder)
    job = monitor.job(requests.stream, ECHO_MODEL, length="2 hours")
    requests.deliver(
        request(1), request(2), request(3, safety=None), request(4, maintenance="new")
    )
    run_available_now(job)
    for commit_file in (tmp_path / "job/progress/commits").iterdir():
        commit_file.unlink()
    run_available_now(job)
    windows = (datetime(2024, 12, 31, 23), datetime(2025, 1, 1))
    assert sorted_rows(monitor.read()) == [(start, 4, 1, 1, 0.5) for start in windows]


def test_file_with_old_modification_time_is_processed(spark, requests, folder):
    monitor = RejectMonitor(spark, folder)
    job = monitor.job(requests.stream, ECHO_MODEL, length="1 hour")
    requests.deliver(request(1))
    run_available_now(job)
    os.utime(requests.deliver(request(2)), (1e9, 1e9))
    run_available_now(job)
    assert sorted_rows(monitor.read(), "n_requests") == [(2,)]


def test_confusion_matrix_handles_out_of_order_corrected_and_retracted_outcomes(
    spark, requests, folder, tmp_path
):
    outcomes = Inbox(spark, tmp_path, "request_outcomes")
    confusion = StreamingConfusionMatrix(spark, folder)
    job = confusion.job(requests.stream, outcomes.stream, ECHO_MODEL)
    requests.deliver(request(1), request(2), request(3))
    outcomes.deliver(
        make_outcome(10, 1, "low", day=2),
        make_outcome(11, 2, "med", day=2),
        make_outcome(12, 4, "high"),
    )
    run_available_now(job)
    assert sorted_rows(confusion.read()) == [("low", "low", 1), ("med", "low", 1)]

    requests.deliver(request(1), request(4, maintenance="high"))
    corrected = make_outcome(13, 1, "vhigh", day=2)
    retracted = make_outcome(14, 2, None, day=3)
    stale = make_outcome(15, 1, "med")
    outcomes.deliver(
        corrected,
        retracted,
        stale,
        make_outcome(16, 3, "vhigh"),
        make_outcome(17, 99, "low"),
    )
    with stop_before_commit("cells"):
        run_available_now(job)
    run_available_now(job)
    assert sorted_rows(confusion.read()) == [("high", "high", 1), ("vhigh", "low", 2)]


def test_csv_ingest_loads_each_file_once_and_quarantines_invalid_lines(
    spark, folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    ingest = CsvIngest(spark, folder)
    input_dir.mkdir()
    valid_line = "low,low,4,,small,high,acc,extra\n"
    for name, text in (
        ("a.csv", valid_line * 2 + "\nlow,low\n"),
        ("b.csv", valid_line + valid_line.upper()),
    ):
        (input_dir / name).write_text(text)
        run_available_now(
            ingest.job(read_csv_lines(file_stream(spark), str(input_dir)))
        )
    assert sorted_rows(ingest.read(), "file_name", "person") == [
        ("a.csv", None),
        ("a.csv", None),
        ("b.csv", None),
    ]
    quarantined = sorted_rows(ingest.quarantine(), "file_name", "reason")
    assert quarantined == [("a.csv", "missing feature"), ("b.csv", "unknown band")]


def test_continuous_refit_trains_on_accumulated_cars(spark, folder, models, tmp_path):
    cars = Inbox(spark, tmp_path, "cars")
    refit = ContinuousRefit(spark, folder, PRICE_TASK)
    job = refit.job(cars.stream, DEFAULT_PENALTY, models)
    for rows in ([make_car(0, None)], [make_car(1, doors="4")]):
        cars.deliver(*rows)
        run_available_now(job)
    cars.deliver(make_car(2, "high", doors="5more"), make_car(3, "high", doors="5more"))
    with stop_before_commit():
        run_available_now(job)
    run_available_now(job)
    assert [saved.model.features[1].levels for saved in models.newest(9)] == [
        ("5more", "4"),
        ("4",),
    ]
    assert sorted_rows(refit.read(), "buying", "n_rows") == [("high", 2), ("low", 1)]
