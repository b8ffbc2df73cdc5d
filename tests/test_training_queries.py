"""Test end-to-end training queries against reference models fitted on unaggregated rows."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
from pytest import approx

from bandwright.cars import FEATURE_COLUMNS, DEFAULT_PARAM_GRID
from bandwright.functions.sampling import assign_training_fold
from bandwright.plans import pricing, streams, training
from bandwright.sources.tables import read_table
from tests.brute_force import ReferenceFit, confirmed_requests, parse_csv, filter_usable
from tests.support import collect_by_key, read_rows


def read_requests_by_id(data_dir):
    return {
        request["request_id"]: request
        for request in read_rows(data_dir, "price_requests")
    }


def is_complete(request):
    return all(request[name] for name in FEATURE_COLUMNS)


def assert_predictions_match(predictions, data_dir, get_reference):
    """Assert that each request has one prediction row, matching the model from `get_reference(row)`."""
    requests = read_requests_by_id(data_dir)
    ranges = {
        row["band"]: row["price_range"] for row in read_rows(data_dir, "price_ranges")
    }
    assert predictions.keys() == requests.keys()
    for request_id, row in predictions.items():
        assert row.price_range == ranges.get(row.predicted_band)
        if is_complete(requests[request_id]):
            assert get_reference(row).accepts(requests[request_id], row.predicted_band)
            assert row.status == ("ok" if row.predicted_band else "unseen")
        else:
            assert (row.status, row.predicted_band) == ("missing", None)


def split_cars(spark, data_dir, folds, features=FEATURE_COLUMNS):
    """Return all usable cars, the training split and the holdout split."""
    cars = read_table(spark, data_dir, "cars").withColumn(
        "fold", assign_training_fold("car_id", folds)
    )
    cars = filter_usable(cars.toArrow().to_pylist(), features)
    return (
        cars,
        [car for car in cars if car["fold"] is not None],
        [car for car in cars if car["fold"] is None],
    )


def dealers_with_a_model(all_cars):
    by_dealer = defaultdict(list)
    for car in filter_usable(all_cars):
        by_dealer[car["dealer_id"]].append(car)
    by_dealer.pop(None, None)
    return {
        key: cars
        for key, cars in by_dealer.items()
        if len(cars) >= 50 and len({c["buying"] for c in cars}) > 1
    }


def test_csv_training_reports_metrics_for_selected_model(spark, data_dir):
    [report] = training.train_price_model(spark, data_dir).collect()
    rows = filter_usable(parse_csv(read_rows(data_dir, "car_lines")))
    assert (report.elastic_net, report.reg) in DEFAULT_PARAM_GRID
    assert report.n_usable == len(rows)
    assert report.n_train == approx(0.7 * len(rows), abs=2 * len(rows) ** 0.5)
    assert report.train_recall == report.train_tpr
    metrics = ReferenceFit(rows, (report.elastic_net, report.reg)).metrics(rows)
    names = (
        "Recall",
        "Precision",
        "Recall",
        "FMeasure",
        "TruePositiveRate",
        "FalsePositiveRate",
    )
    assert report[4:] == approx(
        [metrics[f"weighted{name}"] for name in names], abs=3 / len(rows) ** 0.5
    )


def test_training_report_includes_train_and_holdout_metrics(spark, data_dir):
    report = defaultdict(dict)
    for scope, name, value in training.training_report(spark, data_dir).collect():
        report[scope][name] = value
    cars, train, holdout = split_cars(spark, data_dir, folds=3)
    reference = ReferenceFit(
        train,
        (report["parameter"]["elastic_net"], report["parameter"]["reg"]),
        encode_on=cars,
    )
    assert report["train"] == approx(
        {"n_rows": len(train), **reference.metrics(train)}, abs=1e-3
    )
    assert report["holdout"] == approx(
        {"n_rows": len(holdout), **reference.metrics(holdout)}, abs=1e-3
    )


def test_reloaded_model_scores_every_request(spark, data_dir):
    reference = ReferenceFit(filter_usable(parse_csv(read_rows(data_dir, "car_lines"))))
    assert_predictions_match(
        collect_by_key(training.train_then_predict(spark, data_dir), "request_id"),
        data_dir,
        lambda _: reference,
    )


def test_published_model_minimizes_objective_and_reports_prediction_counts(
    spark, training_dir
):
    bands = collect_by_key(training.publish_tuned_model(spark, training_dir), "band")
    rows = filter_usable(parse_csv(read_rows(training_dir, "car_lines")))
    [(n_usable, *penalty)] = {row[1:4] for row in bands.values()}
    reference = ReferenceFit(rows, penalty)
    intercepts, weights = (
        np.array([bands[band][name] for band in reference.labels])
        for name in ("intercept", "weights")
    )
    assert n_usable == len(rows) and tuple(penalty) in DEFAULT_PARAM_GRID
    assert reference.objective_at(
        intercepts, weights
    ) < reference.objective + 0.002 + 40 / len(rows)

    scorable = filter(reference.knows, read_requests_by_id(training_dir).values())
    scores = (
        intercepts
        + weights @ [reference.scaled[name][request[name]] for name in FEATURE_COLUMNS]
        for request in scorable
    )
    expected = Counter(reference.labels[logits.argmax()] for logits in scores)
    assert Counter({band: row.n_requests for band, row in bands.items()}) == expected


def test_reloaded_spark_ml_model_scores_requests_with_known_levels(spark, training_dir):
    reference = ReferenceFit(filter_usable(read_rows(training_dir, "cars")))
    scorable = {
        key: request
        for key, request in read_requests_by_id(training_dir).items()
        if reference.knows(request)
    }
    predictions = collect_by_key(
        training.model_roundtrip(spark, training_dir), "request_id"
    )
    assert predictions.keys() == scorable.keys()
    for request_id, row in predictions.items():
        assert reference.accepts(scorable[request_id], row.predicted_band, slack=0.01)
        assert row.confidence == approx(
            reference.probabilities(scorable[request_id])[row.predicted_band], abs=0.01
        )


def test_each_valid_run_is_tuned_with_its_own_settings(spark, training_dir, caplog):
    report = collect_by_key(
        training.train_from_settings(spark, training_dir), "run_name"
    )
    valid_runs = {
        "by_recall": (FEATURE_COLUMNS, (0.25, 1), "weightedRecall", 3, max),
        "../by loss": (("person", "safety"), (0,), "logLoss", 2, min),
        "by_false_alarms": (
            FEATURE_COLUMNS,
            (0.25, 1),
            "falsePositiveRateByLabel",
            4,
            min,
        ),
    }
    for name, (features, l1_ratios, metric, folds, select_best) in valid_runs.items():
        cars, train, holdout = split_cars(spark, training_dir, folds, features)

        def evaluate(penalty, train_rows, test_rows):
            return ReferenceFit(
                train_rows, penalty, features=features, encode_on=cars
            ).metrics(test_rows)[metric]

        splits = [
            ([c for c in train if c["fold"] != k], [c for c in train if c["fold"] == k])
            for k in range(folds)
        ]
        grid = [(l1_ratio, reg) for l1_ratio in l1_ratios for reg in (0.4, 0.003)]
        best = select_best(
            grid,
            key=lambda penalty: fmean(evaluate(penalty, *split) for split in splits),
        )
        assert report.pop(name)[1:] == approx(
            (True, len(cars), *best, evaluate(best, train, holdout)), abs=1e-5
        )
    assert sorted(report.values()) == [
        (name, False, None, None, None, None) for name in ("padded_name", "unset")
    ]
    assert "unknown feature ' doors'" in caplog.text


def test_dealer_models_are_fitted_independently(spark, data_dir):
    actual = collect_by_key(training.per_dealer_models(spark, data_dir), "dealer_id")
    dealers = dealers_with_a_model(read_rows(data_dir, "cars"))
    assert dealers and actual.keys() == dealers.keys()
    for dealer_id, cars in dealers.items():
        reference = ReferenceFit(cars)
        assert actual[dealer_id][1:4] == approx(
            (len(cars), len(reference.labels), reference.objective), abs=1e-6
        )
        assert actual[dealer_id].accuracy == approx(
            reference.metrics(cars)["accuracy"], abs=1e-3
        )


def test_dealer_and_global_models_are_compared_on_same_holdout(spark, data_dir):
    _, train, holdout = split_cars(spark, data_dir, folds=3)
    global_model = ReferenceFit(train)
    dealers = dealers_with_a_model(train)
    actual = collect_by_key(
        training.dealer_models_holdout(spark, data_dir), "dealer_id"
    )
    assert dealers and actual.keys() == dealers.keys()
    for dealer_id, cars in dealers.items():
        dealer_model = ReferenceFit(cars)
        eval_rows = [
            car
            for car in holdout
            if car["dealer_id"] == dealer_id and dealer_model.knows(car)
        ]
        accuracies = [
            model.metrics(eval_rows)["accuracy"]
            for model in (dealer_model, global_model)
        ]
        assert actual[dealer_id][1:] == approx((len(eval_rows), *accuracies))


def test_prediction_falls_back_from_dealer_model_to_global_model(spark, data_dir):
    dealer_models = {
        key: ReferenceFit(cars)
        for key, cars in dealers_with_a_model(read_rows(data_dir, "cars")).items()
    }
    global_predictions = collect_by_key(
        pricing.predict_price_range(spark, data_dir), "request_id"
    )
    predictions = collect_by_key(
        training.predict_with_dealer_models(spark, data_dir), "request_id"
    )
    assert predictions.keys() == global_predictions.keys()
    assert {row.is_own_model for row in predictions.values()} == {True, False}
    for request_id, request in read_requests_by_id(data_dir).items():
        row, reference = predictions[request_id], dealer_models.get(
            request["dealer_id"]
        )
        if reference and reference.knows(request):
            assert (
                row.is_own_model
                and row.status == "ok"
                and reference.accepts(request, row.predicted_band)
            )
        else:
            assert row[1:] == (False, *global_predictions[request_id][1:])


def test_retraining_uses_cars_and_confirmed_requests(spark, data_dir):
    cars = filter_usable(read_rows(data_dir, "cars"))
    confirmed = confirmed_requests(
        read_rows(data_dir, "price_requests"), read_rows(data_dir, "request_outcomes")
    )
    reference = ReferenceFit(cars + confirmed)
    report = collect_by_key(
        training.retrain_with_outcomes(spark, data_dir), "source_table"
    )
    for source, rows in (("cars", cars), ("price_requests", confirmed)):
        metrics = reference.metrics(rows)
        assert report[source][1:] == approx(
            (len(rows), metrics["logLoss"], metrics["accuracy"]), abs=1e-3
        )


def test_promotion_compares_both_models_on_the_same_requests(spark, data_dir):
    new_model = ReferenceFit(filter_usable(read_rows(data_dir, "cars")))
    old_predictions = {
        row.request_id: row.predicted_band
        for row in pricing.predict_price_range(spark, data_dir).collect()
    }
    confirmed = confirmed_requests(
        read_rows(data_dir, "price_requests"), read_rows(data_dir, "request_outcomes")
    )
    eval_rows = [
        row
        for row in confirmed
        if new_model.knows(row) and old_predictions[row["request_id"]]
    ]
    old_recall = fmean(
        old_predictions[row["request_id"]] == row["buying"] for row in eval_rows
    )
    new_recall = new_model.metrics(eval_rows)["accuracy"]
    [report] = training.retrain_and_promote(spark, data_dir).collect()
    assert report[:3] == approx((len(eval_rows), old_recall, new_recall), abs=1e-3)
    assert report.is_promoted == (new_recall > old_recall)


def test_streaming_refit_matches_batch_fit_on_all_cars(spark, data_dir):
    cars = filter_usable(read_rows(data_dir, "cars"))
    reference = ReferenceFit(cars)
    profiles = streams.stream_refit_model(spark, data_dir).collect()
    counts = Counter(tuple(car[name] for name in FEATURE_COLUMNS) for car in cars)
    assert sorted((row[:5], row.n_cars) for row in profiles) == sorted(counts.items())
    for row in profiles:
        assert reference.accepts(row, row.predicted_band)
        assert row.confidence == approx(
            reference.probabilities(row)[row.predicted_band], abs=1e-4
        )


def test_streaming_predictions_match_their_recorded_model_id(spark, data_dir):
    cars = filter_usable(read_rows(data_dir, "cars"))
    days = [car["listed_at"].toordinal() for car in cars if car["listed_at"]]
    cutoff_day = min(days) + (max(days) - min(days) + 1) / 3
    early_cars = [
        car
        for car in cars
        if not car["listed_at"] or car["listed_at"].toordinal() < cutoff_day
    ]
    reference_models = {1: ReferenceFit(early_cars), 2: ReferenceFit(cars)}
    predictions = collect_by_key(
        streams.stream_score_with_model_swap(spark, data_dir), "request_id"
    )
    assert {row.model_id for row in predictions.values()} == {1, 2}
    assert_predictions_match(
        predictions, data_dir, lambda row: reference_models[row.model_id]
    )
