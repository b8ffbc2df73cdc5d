"""End-to-end CLI tests, from the configuration file to the output and exit code."""

from datetime import datetime
from pathlib import Path

import pytest

from bandwright.cars import CSV_COLUMNS
from bandwright.cli import FAILED, NO_MODEL, REJECTED, SUCCEEDED, main, discover_queries
from bandwright.jobs.predict import DailyPredictions
from bandwright.streaming.answers import PredictionService
from tests.samples import ECHO_MODEL, learnable_cars, request
from tests.support import sorted_rows, write_rows

CAR_FEATURE_VALUES = ["high", "4", "big", "high", "good"]


@pytest.fixture
def run(spark, tmp_path, models):
    """Return a function that runs a CLI command configured to use the test's temporary directory."""
    config_path = tmp_path / "pricing.ini"
    config_path.write_text(f"""
        [APP]
        CSV_DIR = {tmp_path}/csv
        LR_MODEL_DIR = {models.path}
        PRICE_MAPPING_FILE = {Path(__file__).parents[1]}/examples/price_ranges.yaml
        FEATURE_STRING_COLS = safety,maintenance
        LR_ELASTIC_NET_PARAM = 1
        LR_REG_PARAM = 9,0.001
        LR_METRIC_NAME = accuracy
        DATA_SPLIT_COUNT = 2
        [LOGS]
        LOG_PATH = {tmp_path}
        LOG_FILE = %(LOG_PATH)s/all.log
        ERR_FILE = %(LOG_PATH)s/errors.log
        """)
    return lambda command, *args: main(
        [command, "--config", str(config_path), *map(str, args)]
    )


def test_train_then_quote_one_car(run, tmp_path, capsys):
    cars = [row | {"buying": row["maintenance"]} for row in learnable_cars(200)]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/cars.csv").write_text(
        "\n".join(",".join(row[name] for name in CSV_COLUMNS) for row in cars)
    )
    assert run("train") == SUCCEEDED
    log_text = (tmp_path / "all.log").read_text()
    assert (
        "chose Penalty(elastic_net=1.0, reg=0.001)" in log_text
        and "'weightedPrecision': 1.0" in log_text
    )

    assert run("quote", *CAR_FEATURE_VALUES) == SUCCEEDED
    assert capsys.readouterr().out == "high\t100K to 200K\n"
    assert (
        run("quote", "", *CAR_FEATURE_VALUES[1:])
        == run("quote", "unheard of", *CAR_FEATURE_VALUES[1:])
        == REJECTED
    )


def test_failures_set_exit_code_and_log_errors(run, tmp_path):
    assert (run("train"), run("quote", *CAR_FEATURE_VALUES)) == (FAILED, NO_MODEL)
    errors = (tmp_path / "errors.log").read_text()
    assert "PATH_NOT_FOUND" in errors and "no model is saved" in errors


def test_batch_daily_and_streaming_predictions_match(spark, run, models, tmp_path):
    models.save(ECHO_MODEL)
    input_dir = tmp_path / "requests"
    write_rows(
        input_dir / "0.parquet",
        "price_requests",
        [request(1), request(2, datetime(2025, 1, 2), doors=None)],
    )
    assert run("predict", input_dir, tmp_path / "all") == SUCCEEDED
    assert (
        run("daily", input_dir, tmp_path / "daily", "--until", "2025-01-03")
        == SUCCEEDED
    )
    assert run("watch", input_dir, tmp_path / "watched", "--once") == SUCCEEDED
    for predictions_df in (
        spark.read.parquet(f"{tmp_path}/all"),
        DailyPredictions(spark, f"{tmp_path}/daily").read(),
        PredictionService(spark, f"{tmp_path}/watched").read(),
    ):
        actual = sorted_rows(predictions_df, "request_id", "status", "price_range")
        assert actual == [(1, "ok", "40K to 60K"), (2, "missing", None)]


def test_queries_can_be_listed_and_run(spark, small_dir, folder, capsys):
    assert main(["list"]) == SUCCEEDED
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())
    assert (
        main(["query", "confusion_matrix", small_dir, "--output", folder]) == SUCCEEDED
    )
    assert spark.read.parquet(folder).count() == 16
