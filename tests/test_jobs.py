"""Tests for batch job idempotency, recovery after interruption and out-of-order input."""

import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from bandwright.cars import CSV_COLUMNS, PRICE_TASK, DEFAULT_PENALTY
from bandwright.concurrency import map_concurrently
from bandwright.jobs.dealer_models import train_dealer_models
from bandwright.jobs.labelled_table import LabelledRequests
from bandwright.jobs.load_csv import (
    load_csv_folder,
    read_loaded_rows,
    read_quarantined_lines,
)
from bandwright.jobs.predict import DailyPredictions, price_requests, quote
from bandwright.jobs.promote import promote_if_better
from bandwright.jobs.resumable_search import ResumableSearch
from bandwright.jobs.train import (
    run_model_folder,
    train,
    train_configured_runs,
    train_from_csv,
)
from bandwright.jobs.vocabulary_history import VocabularyHistory
from bandwright.model import Model, penalty_grid
from bandwright.operators.id_sets import (
    WORD_BUCKET_EXPR,
    PACKED_SCHEMA,
    IdSet,
    unite_ids,
    unpack_ids,
)
from bandwright.operators.scoring import score
from bandwright.settings import TrainingSettings
from bandwright.sources.csv_files import read_csv_folder
from bandwright.sources.folders import temporary_folder
from bandwright.sources.models import ModelFolder, NoModelError
from bandwright.sources.spark_ml import load_pipeline, save_pipeline
from bandwright.sources.stored import MergedTable
from tests.samples import (
    ECHO_MODEL,
    PRICE_RANGES,
    make_car,
    learnable_cars,
    make_outcome,
    request,
    run,
    saved,
)
from tests.support import (
    collect_by_key,
    make_df,
    sorted_rows,
    stop_before_commit,
    write_rows,
)

ALWAYS_LOW_MODEL = replace(ECHO_MODEL, intercepts=(99.0, 0.0, 0.0, 0.0))


@pytest.fixture
def ranges(spark):
    return make_df(spark, "price_ranges", PRICE_RANGES)


def test_retraining_replaces_active_model(spark, models):
    cars = make_df(spark, "cars", learnable_cars(200))
    for features in (("safety",), ("person", "maintenance")):
        result = train(
            cars,
            TrainingSettings(features, grid=(DEFAULT_PENALTY,)),
            models.path,
            key="car_id",
        )
        assert models.load() == result.model
        assert result.model.feature_names == features


def test_republishing_replaces_pipeline_and_spark_ml_predictions_match(
    spark, tmp_path, models, ranges
):
    rows = learnable_cars(200)
    pipeline_path = f"{tmp_path}/published"
    cars = make_df(spark, "cars", rows)
    cars.select(*CSV_COLUMNS).write.csv(f"{tmp_path}/csv")
    for features in (("safety",), ("doors", "maintenance")):
        settings = TrainingSettings(features, grid=(DEFAULT_PENALTY,))
        model = train_from_csv(
            spark, f"{tmp_path}/csv", settings, models.path, pipeline_path
        ).model
    assert (
        load_pipeline(pipeline_path) == model
        and len(list(Path(pipeline_path, "stages").iterdir())) == 6
    )
    assert [
        load_pipeline(str(backup)).feature_names
        for backup in tmp_path.glob("published.*")
    ] == [("safety",)]

    expected = dict(score(cars, model).select("car_id", "predicted_label").collect())
    spark_ml_predictions = PipelineModel.load(pipeline_path).transform(
        cars.drop("buying")
    )
    assert (
        dict(spark_ml_predictions.select("car_id", "predicted_label").collect())
        == expected
    )
    assert (
        quote(rows[0], pipeline_path, ranges).predicted_band
        == expected[rows[0]["car_id"]]
    )
    with pytest.raises(FileExistsError):
        save_pipeline(spark, model, f"{tmp_path}/csv")


def test_rescoring_overwrites_predictions_only_on_success(
    spark, models, ranges, folder
):
    requests = make_df(spark, "price_requests", [request(1, maintenance="high")])
    for model in (ECHO_MODEL, ALWAYS_LOW_MODEL):
        models.save(model)
        price_requests(requests, models.path, ranges, folder)
    with pytest.raises(Exception, match="broken input"):
        price_requests(
            requests.filter("isnull(raise_error('broken input'))"),
            models.path,
            ranges,
            folder,
        )
    assert sorted_rows(spark.read.parquet(folder), "predicted_band") == [("low",)]


def test_training_raises_on_missing_input_path(spark, folder, models):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        train_from_csv(spark, folder, TrainingSettings(), models.path)


def test_each_successful_run_saves_model_under_root_dir(spark, folder):
    runs = [
        run("../up", feature_cols="doors"),
        run("no_cars", feature_cols="person"),
        run("bad", fold_count="1"),
    ]
    cars = make_df(
        spark, "cars", [row | {"person": None} for row in learnable_cars(100)]
    )
    report = collect_by_key(
        train_configured_runs(make_df(spark, "run_settings", runs), cars, folder),
        "run_name",
    )
    assert {
        name: (row.is_valid, row.n_usable, row.problems) for name, row in report.items()
    } == {
        "../up": (True, 100, []),
        "no_cars": (True, 0, ["there are no usable rows to train on"]),
        "bad": (False, None, ["the fold count must be an integer above 1"]),
    }
    assert list(Path(folder).iterdir()) == [Path(run_model_folder(folder, "../up"))]
    assert ModelFolder(
        spark, run_model_folder(folder, "../up")
    ).load().feature_names == ("doors",)


def test_concurrent_jobs_inherit_caller_job_group(spark):
    sc, key = spark.sparkContext, "spark.jobGroup.id"
    sc.setLocalProperty(key, "nightly")
    try:
        groups = map_concurrently(
            spark, lambda item: (item, sc.getLocalProperty(key)), range(6)
        )
    finally:
        sc.setLocalProperty(key, None)
    assert groups == [(item, "nightly") for item in range(6)]


def test_saved_dealer_model_reproduces_reported_accuracy(spark, folder):
    cars = make_df(spark, "cars", learnable_cars(151))
    [row] = train_dealer_models(cars, DEFAULT_PENALTY, folder, min_cars=51).collect()
    scored = score(cars.filter("dealer_id = 0"), Model.from_row(row))
    assert (row.dealer_id, row.accuracy) == (
        0,
        scored.filter("predicted_label = buying").count() / 51,
    )


def test_partially_written_model_is_not_loaded(models):
    models.save(ECHO_MODEL)
    # Simulate the partial file left by an interrupted write.
    partial_file = Path(models.path, "_temporary/0/part-00000.parquet")
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")
    assert models.load() == ECHO_MODEL


def test_new_model_becomes_active_despite_clock_skew(models):
    write_rows(
        f"{models.path}/old.parquet",
        "saved_models",
        [saved(7, datetime(2999, 1, 1), ALWAYS_LOW_MODEL)],
    )
    assert models.save(ECHO_MODEL) == 8
    assert models.newest(3) == [(8, ECHO_MODEL), (7, ALWAYS_LOW_MODEL)]


def test_model_ids_stay_unique_when_existing_ids_are_out_of_order(models):
    history = [
        saved(2, datetime(2025, 1, 1), ALWAYS_LOW_MODEL),
        saved(1, datetime(2025, 2, 1), ALWAYS_LOW_MODEL),
    ]
    write_rows(f"{models.path}/old.parquet", "saved_models", history)
    assert models.save(ECHO_MODEL) == 3


def test_scoring_raises_on_missing_model(spark, models, ranges, folder):
    with pytest.raises(NoModelError, match="train one first"):
        price_requests(
            make_df(spark, "price_requests", [request(1)]), models.path, ranges, folder
        )


def test_scoring_resolves_columns_by_name_and_uses_saved_vocabulary(
    spark, models, ranges, folder
):
    models.save(ECHO_MODEL)
    rows = [
        request(1, maintenance="high"),
        request(2, maintenance="vhigh"),
        request(3, maintenance=" "),
    ]
    requests = make_df(
        spark, "price_requests", [*rows, request(4, maintenance="?", doors="")]
    )
    price_requests(requests.select(requests.columns[::-1]), models.path, ranges, folder)
    assert sorted_rows(spark.read.parquet(folder)) == [
        (1, "ok", "high", "dear"),
        (2, "ok", "vhigh", None),
        (3, "unseen", None, None),
        (4, "missing", None, None),
    ]


@pytest.mark.parametrize(
    ("old", "new", "recalls"),
    [
        (ALWAYS_LOW_MODEL, ECHO_MODEL, (0.5, 1)),
        (ECHO_MODEL, ALWAYS_LOW_MODEL, (1, 0.5)),
        (ECHO_MODEL, replace(ECHO_MODEL, reg=1), (1, 1)),
    ],
    ids=["better", "worse", "equal"],
)
def test_only_a_better_model_is_promoted(spark, models, old, new, recalls):
    models.save(old)
    labelled = make_df(
        spark,
        "cars",
        [
            make_car(1),
            make_car(2, "high", maintenance="high"),
            make_car(3, maintenance="unknown"),
        ],
    )
    is_better = recalls[1] > recalls[0]
    assert promote_if_better(models, new, labelled, "buying") == (
        2,
        *recalls,
        is_better,
    )
    assert models.load() == (new if is_better else old)


def test_csv_lines_are_loaded_or_quarantined(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(b'low,"a,b",3,,5,6,7\r\n \t\r\nlow,2\r\n')
    (input_dir / "b.csv").write_text("1,2,3,4,5,6,7,")
    load_csv_folder(spark, str(input_dir), folder)
    assert sorted_rows(read_loaded_rows(spark, folder)) == [
        ("a.csv", "low", "a,b", "3", None, "5", "6", "7")
    ]
    expected_quarantined = [
        ("a.csv", "low,2", 2, "short"),
        ("b.csv", "1,2,3,4,5,6,7,", 8, "long"),
    ]
    assert sorted_rows(read_quarantined_lines(spark, folder)) == expected_quarantined
    expected_truncated = [
        ("a.csv", "low", "2"),
        ("a.csv", "low", "a,b"),
        ("b.csv", "1", "2"),
    ]
    assert (
        sorted_rows(read_csv_folder(spark, str(input_dir), ["first", "second"]))
        == expected_truncated
    )


def test_daily_scoring_recovers_from_interruption_and_rescores_only_target_day(
    spark, folder, ranges
):
    rows = [
        request(day, datetime(2025, 1, day, 23, 59), maintenance="high")
        for day in (1, 2, 2, 4)
    ]
    requests = make_df(spark, "price_requests", rows)
    predictions = DailyPredictions(spark, folder)

    def read_bands():
        return sorted_rows(predictions.read(), "request_id", "predicted_band")

    predictions.score_new_requests(requests, ECHO_MODEL, ranges, until=date(2025, 1, 2))
    with stop_before_commit():
        predictions.score_new_requests(requests, ECHO_MODEL, ranges)
    assert read_bands() == [(1, "high")]

    predictions.score_new_requests(requests, ALWAYS_LOW_MODEL, ranges)
    predictions.score_new_requests(requests, ECHO_MODEL, ranges)
    assert read_bands() == [(1, "high"), (2, "low"), (4, "low")]

    predictions.rescore_day(requests, ECHO_MODEL, ranges, date(2025, 1, 2))
    assert read_bands() == [(1, "high"), (2, "high"), (4, "low")]


@pytest.mark.parametrize(
    "first_run", ["request_id < 15", "request_id != 3", "request_id DIV 10 != 1"]
)
def test_daily_scoring_backfills_partial_days_and_late_data(
    spark, tmp_path, ranges, first_run
):
    rows = [
        request(i, datetime(2025, 1, 1 + i // 10, 2 * (i % 10)), maintenance="high")
        for i in [*range(30), 3, 14]
    ]
    requests = make_df(spark, "price_requests", rows)
    expected = sorted_rows(
        requests.distinct(), "request_id", F.expr(f"if({first_run}, 'high', 'low')")
    )
    for name, second_batch in (
        ("all", requests),
        ("only late", requests.filter(f"NOT ({first_run})")),
    ):
        predictions = DailyPredictions(spark, f"{tmp_path}/{name}")
        predictions.score_new_requests(requests.filter(first_run), ECHO_MODEL, ranges)
        predictions.score_new_requests(second_batch, ALWAYS_LOW_MODEL, ranges)
        assert (
            sorted_rows(predictions.read(), "request_id", "predicted_band") == expected
        )


def test_daily_scoring_prunes_partitions_before_start_date(
    spark, tmp_path, folder, ranges
):
    files = [
        tmp_path / f"requests/received_day=2025-01-0{day}/0.parquet" for day in (1, 2)
    ]
    for day, path in enumerate(files, start=1):
        write_rows(path, "price_requests", [request(day, datetime(2025, 1, day))])
    requests = spark.read.parquet(f"{tmp_path}/requests")
    predictions = DailyPredictions(spark, folder)
    predictions.score_new_requests(requests, ECHO_MODEL, ranges, until=date(2025, 1, 2))
    # Corrupt the first partition so that reading it again would fail.
    files[0].write_bytes(b"")
    predictions.score_new_requests(requests, ECHO_MODEL, ranges, since=date(2025, 1, 2))
    assert sorted_rows(predictions.read(), "request_id", F.day("received_day")) == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_labelled_request_updates_are_idempotent_and_order_independent(
    spark, folder, order
):
    requests = make_df(
        spark,
        "price_requests",
        [request(1), request(1), request(2), request(3, doors=None)],
    )
    batches = [
        [
            make_outcome(10, 1, "low"),
            make_outcome(11, 2, "low"),
            make_outcome(12, 99, "low"),
        ],
        [
            make_outcome(13, 1, "high"),
            make_outcome(5, 2, None, day=2),
            make_outcome(14, 3, "LOW"),
        ],
        [make_outcome(6, 3, "med", day=3)],
    ]
    for batch_index in order:
        LabelledRequests(spark, folder).apply(
            make_df(spark, "request_outcomes", batches[batch_index]), requests
        )
    actual = sorted_rows(
        LabelledRequests(spark, folder).read(),
        "request_id",
        "outcome_id",
        "buying",
        "doors",
    )
    assert actual == [(1, 13, "high", "4"), (3, 6, "med", None)]


def test_outcome_is_joined_to_late_arriving_request(spark, folder):
    table = LabelledRequests(spark, folder)
    early_outcomes = make_df(
        spark,
        "request_outcomes",
        [
            make_outcome(10, 1, "low"),
            make_outcome(11, 2, "med"),
            make_outcome(12, 2, "high"),
        ],
    )
    table.apply(early_outcomes, make_df(spark, "price_requests", [request(1)]))
    table.apply(
        make_df(spark, "request_outcomes", []),
        make_df(spark, "price_requests", [request(1), request(2)]),
    )
    assert sorted_rows(table.read(), "request_id", "buying") == [
        (1, "low"),
        (2, "high"),
    ]


def test_vocabulary_merge_is_incremental_and_idempotent(spark, folder):
    def make_listings(month, *doors):
        return make_df(
            spark,
            "cars",
            [
                make_car(0, doors=value, listed_at=datetime(2024, month, 9))
                for value in doors
            ],
        )

    def read_history():
        entries = history.read().filter("feature = 'doors'")
        return sorted_rows(
            entries,
            F.month("month_start"),
            "category",
            "n_cars",
            "code",
            "previous_code",
        )

    history = VocabularyHistory(spark, folder)
    march_batch = make_listings(3, "2", "2")
    history.merge(make_listings(1, "4"), "january")
    history.merge(march_batch, "march")
    expected = [(1, "4", 1, 0, None), (3, "2", 2, 0, None), (3, "4", 1, 1, 0)]
    assert read_history() == expected
    history.merge(march_batch, "march")
    assert read_history() == expected

    for _ in range(2):
        history.merge(
            make_listings(1, "4").union(make_listings(2, "4", "3")), "late cars"
        )
    february_rows = [(2, "3", 1, 1, None), (2, "4", 3, 0, 0)]
    march_rows = [(3, "2", 2, 1, None), (3, "3", 1, 2, 1)]
    assert read_history() == [
        (1, "4", 2, 0, None),
        *february_rows,
        *march_rows,
        (3, "4", 3, 0, 0),
    ]


def test_resumed_search_runs_only_missing_fits(spark, folder, models):
    cars = make_df(spark, "cars", learnable_cars(150))
    grid = penalty_grid([1], [5, 0.01, 1])

    def make_search(df):
        return ResumableSearch(df, PRICE_TASK, "car_id", grid, "logLoss", 2, folder)

    initial_search = make_search(cars)
    assert initial_search.run(max_candidates=1) == [0]
    with stop_before_commit():
        initial_search.run()
    resumed_search = make_search(cars.repartition(3))
    assert resumed_search.run() == [1, 2]
    assert resumed_search.finish(models) == 1
    assert (resumed_search.scores().count(), models.load().reg) == (6, 0.01)
    assert make_search(cars.filter("car_id > 0")).scores().count() == 0


def test_merged_table_preserves_totals_across_compaction_and_replays(spark, folder):
    table = MergedTable(
        spark,
        folder,
        "n bigint",
        lambda df: df.agg(F.sum("n").alias("n")),
        merge_after=2,
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.add(spark.sql(f"SELECT {10**batch_id}L AS n"), batch_id)
    assert sorted_rows(table.read()) == [(1000,), (111,)]
    assert sorted_rows(table.read(before=2)) == [(1,), (10,)]
    assert table.merged().collect() == [(1111,)]


def test_batch_does_not_read_or_rewrite_unaffected_buckets(spark, folder):
    table = MergedTable(
        spark, folder, PACKED_SCHEMA, unite_ids, WORD_BUCKET_EXPR, merge_after=2
    )
    oldest_id, old_id, recent_id = 7, 1 << 22, 2 << 22

    def ingest_ids(*ids):
        incoming_ids = IdSet.of(
            make_df(spark, "price_requests", list(map(request, ids)))
        )
        duplicates = sorted_rows(
            unpack_ids(incoming_ids.intersect(table.read(buckets=incoming_ids.buckets)))
        )
        table.add(incoming_ids.words)
        return duplicates

    ingest_ids(oldest_id, old_id, recent_id)
    # Corrupt bucket 1 so that reading or rewriting it would fail.
    [unaffected_file] = Path(folder).glob("*/bucket=1/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"broken")
    assert ingest_ids(recent_id + 1) == ingest_ids(recent_id + 2) == []
    assert ingest_ids(recent_id + 3, oldest_id) == [(oldest_id,)]
    unaffected_file.write_bytes(original_bytes)

    replaced_dirs = table.replaced_folders()
    assert [Path(bucket_dir).name for bucket_dir in replaced_dirs] == ["bucket=2"] * 2
    for bucket_dir in replaced_dirs:
        shutil.rmtree(bucket_dir)
    stored_ids = {row.request_id for row in unpack_ids(table.merged()).collect()}
    assert stored_ids == {oldest_id, old_id, *range(recent_id, recent_id + 4)}


def test_as_of_lookup_finds_active_model_in_large_history(spark, models):
    start = datetime(2025, 1, 1)
    history = [
        saved(i, start + timedelta(minutes=7 * (i // 2)), ECHO_MODEL)
        for i in range(3000)
    ]
    write_rows(f"{models.path}/old.parquet", "saved_models", history)
    minutes = [-1, 0, 6, 7, 60, 63, 5000, 10_492, 10_493, 10**6]
    requests = make_df(
        spark,
        "price_requests",
        [request(minute, start + timedelta(minutes=minute)) for minute in minutes],
    )
    actual = dict(
        models.with_id_in_service(requests, "received_at")
        .select("request_id", "model_id")
        .collect()
    )
    assert actual == {
        minute: min(minute // 7 * 2 + 1, 2999) if minute >= 0 else None
        for minute in minutes
    }


def test_temporary_folder_uses_checkpoint_dir_and_deletes_only_itself(spark):
    with temporary_folder(spark, "test") as outer:
        with temporary_folder(spark, "test") as inner:
            assert inner.startswith(
                spark.conf.get(
                    "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
                )
            )
        assert Path(outer).exists() and not Path(inner).exists()
