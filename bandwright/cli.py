"""Train a price-band model, price requests with it, or run a ready-made query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bandwright.cars import FEATURE_COLUMNS
from bandwright.jobs.predict import DailyPredictions, price_requests, quote
from bandwright.jobs.train import train_from_csv
from bandwright.plans import (
    evaluation,
    features,
    fits,
    ingest,
    monitoring,
    pricing,
    profiling,
    streams,
    training,
    tuning,
)
from bandwright.sources.config_files import AppConfig, read_price_ranges
from bandwright.sources.models import ModelFolder, NoModelError
from bandwright.sources.tables import SCHEMAS
from bandwright.streaming.answers import PredictionService
from bandwright.streaming.running import run_available_now, parquet_stream

log = logging.getLogger("bandwright")

SUCCEEDED, FAILED, REJECTED, NO_MODEL = 0, 1, 2, 3

_QUERY_MODULES = (
    training,
    pricing,
    ingest,
    profiling,
    features,
    fits,
    tuning,
    evaluation,
    monitoring,
    streams,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    arguments = _parser().parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(query).splitlines()[0]}"
                for name, query in discover_queries().items()
            )
        )
        return SUCCEEDED
    config = AppConfig(arguments.config) if arguments.config else None
    with _configure_logging(config):
        try:
            spark = SparkSession.builder.appName(
                f"bandwright {arguments.command}"
            ).getOrCreate()
            return arguments.run(spark, config, arguments)
        except NoModelError as error:
            log.error("%s", error)
            return NO_MODEL
        except Exception:
            log.exception("%s failed", arguments.command)
            return FAILED


def _train(
    spark: SparkSession, config: AppConfig, arguments: argparse.Namespace
) -> int:
    train_from_csv(
        spark,
        config.csv_folder,
        config.training,
        config.model_folder,
        arguments.publish,
    )
    return SUCCEEDED


def _predict(
    spark: SparkSession, config: AppConfig, arguments: argparse.Namespace
) -> int:
    ranges = read_price_ranges(spark, config.price_mapping)
    requests = spark.read.parquet(arguments.requests)
    predictions = price_requests(
        requests, arguments.model or config.model_folder, ranges, arguments.output
    )
    log.info(
        "requests by status: %s", dict(predictions.groupBy("status").count().collect())
    )
    return SUCCEEDED


def _daily(
    spark: SparkSession, config: AppConfig, arguments: argparse.Namespace
) -> int:
    model = ModelFolder(spark, config.model_folder).load()
    ranges = read_price_ranges(spark, config.price_mapping)
    requests = spark.read.parquet(arguments.requests)
    DailyPredictions(spark, arguments.output).score_new_requests(
        requests, model, ranges, arguments.since, arguments.until
    )
    return SUCCEEDED


def _watch(
    spark: SparkSession, config: AppConfig, arguments: argparse.Namespace
) -> int:
    models = ModelFolder(spark, config.model_folder)
    ranges = read_price_ranges(spark, config.price_mapping)
    log.info("starting with model %d", models.newest(1)[0].model_id)
    requests = parquet_stream(spark, arguments.inbox, SCHEMAS["price_requests"])
    job = PredictionService(spark, arguments.output).job(requests, models, ranges)
    if arguments.once:
        run_available_now(job)
    else:
        job.start().awaitTermination()
    return SUCCEEDED


def _quote(
    spark: SparkSession, config: AppConfig, arguments: argparse.Namespace
) -> int:
    car = {name: getattr(arguments, name) for name in FEATURE_COLUMNS}
    prediction = quote(
        car,
        arguments.model or config.model_folder,
        read_price_ranges(spark, config.price_mapping),
    )
    if prediction.status != "ok":
        log.error("no price for %s: a value is %s", car, prediction.status)
        return REJECTED
    log.info(
        "%s is in the band %s: %s",
        car,
        prediction.predicted_band,
        prediction.price_range,
    )
    print(f"{prediction.predicted_band}\t{prediction.price_range or ''}")
    return SUCCEEDED


def _query(spark: SparkSession, _: None, arguments: argparse.Namespace) -> int:
    result = discover_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)
    return SUCCEEDED


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bandwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--config", required=True, help="the INI file with the folders and settings"
    )
    scoring_parser = argparse.ArgumentParser(add_help=False, parents=[config_parser])
    scoring_parser.add_argument(
        "--model",
        help="another model folder than the configured one, such as a published model",
    )

    train_parser = subparsers.add_parser(
        "train",
        parents=[config_parser],
        help="tune and save a model from the CSV folder",
    )
    train_parser.add_argument(
        "--publish",
        help="also replace the model in this folder, in Spark ML's saved-pipeline format",
    )
    train_parser.set_defaults(run=_train)

    predict_parser = subparsers.add_parser(
        "predict", parents=[scoring_parser], help="price a table of requests"
    )
    predict_parser.add_argument(
        "requests", help="a Parquet table with request_id and the five features"
    )
    predict_parser.add_argument("output", help="the folder for the answers")
    predict_parser.set_defaults(run=_predict)

    daily_parser = subparsers.add_parser(
        "daily",
        parents=[config_parser],
        help="price the requests that earlier runs have not",
    )
    daily_parser.add_argument(
        "requests",
        help="a Parquet table with request_id, the five features and received_at",
    )
    daily_parser.add_argument("output", help="the folder of the table of answers")
    daily_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first day on which to look for new requests",
    )
    daily_parser.add_argument(
        "--until",
        type=date.fromisoformat,
        help="the first day to leave for a later run",
    )
    daily_parser.set_defaults(run=_daily)

    watch_parser = subparsers.add_parser(
        "watch", parents=[config_parser], help="price request files as they arrive"
    )
    watch_parser.add_argument(
        "inbox", help="the folder in which Parquet files of requests appear"
    )
    watch_parser.add_argument(
        "output", help="the folder for the answers and the job's progress"
    )
    watch_parser.add_argument(
        "--once",
        action="store_true",
        help="stop when all files that have arrived are answered",
    )
    watch_parser.set_defaults(run=_watch)

    quote_parser = subparsers.add_parser(
        "quote", parents=[scoring_parser], help="print one car's band and price range"
    )
    for name in FEATURE_COLUMNS:
        quote_parser.add_argument(name)
    quote_parser.set_defaults(run=_quote)

    subparsers.add_parser("list", help="describe the ready-made queries")
    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see the command list",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
    query_parser.set_defaults(run=_query, config=None)
    return parser


@contextmanager
def _configure_logging(config: AppConfig | None) -> Iterator[None]:
    """Attach console and configured file handlers to the package logger for the duration of the context."""
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if config:
        for path, level in (
            (config.log_file, logging.NOTSET),
            (config.error_file, logging.ERROR),
        ):
            if path:
                handlers.append(logging.FileHandler(path, encoding="utf-8"))
                handlers[-1].setLevel(level)
    log.setLevel(config.log_level if config else logging.INFO)
    for handler in handlers:
        handler.setFormatter(
            logging.Formatter("%(asctime)s %(levelname)s %(name)s %(message)s")
        )
        log.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()
