"""Test the fitting and tuning queries against reference fits on unaggregated rows."""

import logging
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pytest import approx

from bandwright.cars import (
    BANDS,
    CANDIDATE_FEATURES,
    CAR_CLASSES,
    CSV_COLUMNS,
    FEATURE_COLUMNS,
    DEFAULT_PARAM_GRID,
)
from bandwright.functions.sampling import first_sample, assign_fold, is_train_split
from bandwright.plans import fits, tuning
from bandwright.sources.tables import read_table
from tests.brute_force import ReferenceFit, filter_usable
from tests.support import collect_by_key, read_rows


@pytest.fixture
def cars(spark, data_dir):
    """Return the usable cars with the library's split, fold and sample assignments."""
    sampling_cols = {
        "is_training": is_train_split("car_id"),
        "fold": assign_fold("car_id", 3),
        "curve_sample": first_sample("car_id", [0.1, 0.25, 0.5, 1]),
        "halving_sample": first_sample("car_id", [1 / 9, 1 / 3, 1]),
    }
    return filter_usable(
        read_table(spark, data_dir, "cars")
        .withColumns(sampling_cols)
        .toArrow()
        .to_pylist()
    )


def fold_metrics(cars, penalty, fold):
    reference = ReferenceFit(
        [car for car in cars if car["fold"] != fold], penalty, encode_on=cars
    )
    return reference.metrics([car for car in cars if car["fold"] == fold])


def test_coefficients_minimise_objective(spark, data_dir, cars):
    reference = ReferenceFit(cars)
    actual = collect_by_key(fits.fit_coefficients(spark, data_dir), "band")
    intercepts = np.array([actual[band].intercept for band in reference.labels])
    weights = np.array(
        [
            [actual[band][f"w_{name}"] for name in FEATURE_COLUMNS]
            for band in reference.labels
        ]
    )
    assert {band: row.n_cars for band, row in actual.items()} == Counter(
        car["buying"] for car in cars
    )
    assert intercepts.sum() == approx(0, abs=1e-9)
    assert reference.objective_at(intercepts, weights) == approx(
        reference.objective, rel=1e-7
    )


def test_class_probabilities_match_reference_and_sum_to_band_counts(
    spark, data_dir, cars
):
    reference = ReferenceFit(cars)
    actual = collect_by_key(fits.fit_class_probabilities(spark, data_dir), "car_id")
    assert len(actual) == len(cars)
    for car in cars:
        row = actual[car["car_id"]]
        assert {band: row[f"p_{band}"] for band in BANDS} == approx(
            reference.probabilities(car), abs=1e-4
        )
        assert reference.accepts(car, row.predicted_band)
    totals = {band: sum(row[f"p_{band}"] for row in actual.values()) for band in BANDS}
    assert totals == approx(dict(Counter(car["buying"] for car in cars)), rel=1e-4)


def test_convergence_history_decreases_from_label_entropy_to_minimum(
    spark, data_dir, cars
):
    iterations, objectives = zip(
        *sorted(fits.fit_convergence_history(spark, data_dir).collect())
    )
    priors = np.array(list(Counter(car["buying"] for car in cars).values())) / len(cars)
    assert iterations == tuple(range(len(iterations)))
    assert list(objectives) == sorted(objectives, reverse=True)
    assert (objectives[0], objectives[-1]) == approx(
        (-priors @ np.log(priors), ReferenceFit(cars).objective)
    )


def test_holdout_predictions_depend_only_on_training_split(
    spark, data_dir, cars, caplog
):
    with caplog.at_level(logging.INFO, "bandwright"):
        actual = collect_by_key(fits.holdout_predictions(spark, data_dir), "car_id")
    reference = ReferenceFit([car for car in cars if car["is_training"]])
    assert {key: row.side == "train" for key, row in actual.items()} == {
        c["car_id"]: c["is_training"] for c in cars
    }
    assert all(
        reference.accepts(car, actual[car["car_id"]].predicted_band) for car in cars
    )
    assert any(
        "held-out" in message and "weightedRecall" in message
        for message in caplog.messages
    )


def test_regularization_path_ends_at_majority_class_baseline(spark, data_dir, cars):
    reg_path = collect_by_key(fits.regularization_path(spark, data_dir), "reg")
    assert len(reg_path) == 9
    for reg, row in reg_path.items():
        reference = ReferenceFit(cars, (1, reg))
        assert row.objective == approx(reference.objective)
        assert row.accuracy == approx(reference.metrics(cars)["accuracy"], abs=1e-3)
    baseline_accuracy = max(Counter(car["buying"] for car in cars).values()) / len(cars)
    assert (reg_path[1].n_nonzero, reg_path[1].accuracy) == (0, baseline_accuracy)
    assert reg_path[0.1].n_nonzero < reg_path[0.0002].n_nonzero <= 20


def test_learning_curve_fits_nested_samples(spark, data_dir, cars):
    curve = collect_by_key(fits.learning_curve(spark, data_dir), "pct")
    holdout_cars = [car for car in cars if not car["is_training"]]
    for sample_index, pct in enumerate((10, 25, 50, 100)):
        sample = [
            car
            for car in cars
            if car["is_training"] and car["curve_sample"] <= sample_index
        ]
        accuracy = ReferenceFit(sample, encode_on=cars).metrics(holdout_cars)[
            "accuracy"
        ]
        assert tuple(curve[pct]) == approx(
            (pct, len(cars), len(sample), len(holdout_cars), accuracy), abs=3e-3
        )
        assert len(sample) == approx(0.007 * pct * len(cars), abs=2 * len(cars) ** 0.5)


def test_backtest_trains_on_earlier_months_only(spark, data_dir, cars):
    dated_cars = [
        car | {"month": car["listed_at"].date().replace(day=1)}
        for car in cars
        if car["listed_at"]
    ]
    actual = collect_by_key(fits.rolling_backtest(spark, data_dir), "month_start")
    assert sorted(actual) == sorted({car["month"] for car in dated_cars})[1:]
    for month, row in actual.items():
        train_cars = [car for car in dated_cars if car["month"] < month]
        test_cars = [c for c in dated_cars if c["month"] == month]
        reference = ReferenceFit(train_cars)
        n_scorable = sum(map(reference.knows, test_cars))
        metrics = reference.metrics(test_cars)
        assert (row.n_train, row.n_unseen, row.n_scored) == (
            len(train_cars),
            len(test_cars) - n_scorable,
            n_scorable,
        )
        assert (row.log_loss, row.accuracy) == approx(
            (metrics["logLoss"], metrics["accuracy"]), abs=1e-3
        )


def test_alternate_label_model_also_scores_unlabelled_rows(spark, data_dir):
    cars = read_rows(data_dir, "cars")
    feature_cols = CSV_COLUMNS[:-1]
    train_cars = filter_usable(cars, feature_cols, "car_class", CAR_CLASSES)
    reference = ReferenceFit(train_cars, features=feature_cols, label="car_class")
    actual = collect_by_key(fits.train_other_label(spark, data_dir), "car_id")
    assert {key for key, row in actual.items() if row.is_training} == {
        car["car_id"] for car in train_cars
    }
    assert {key: row.is_scored for key, row in actual.items()} == {
        car["car_id"]: reference.knows(car) for car in cars
    }
    assert all(
        reference.accepts(car, actual[car["car_id"]].predicted_class) for car in cars
    )


def test_grid_report_includes_all_folds_and_flags_first_best_candidate(
    spark, data_dir, cars
):
    report = sorted(tuning.cv_grid_report(spark, data_dir).collect())
    assert [(row.elastic_net, row.reg) for row in report] == list(DEFAULT_PARAM_GRID)
    for row, penalty in zip(report, DEFAULT_PARAM_GRID):
        recalls = [
            fold_metrics(cars, penalty, fold)["weightedRecall"] for fold in range(3)
        ]
        assert row.fold_recalls == approx(recalls, abs=3e-3)
        assert (row.n_usable, row.mean_recall) == approx(
            (len(cars), fmean(row.fold_recalls))
        )
    assert [row for row in report if row.is_best] == [
        max(report, key=lambda row: row.mean_recall)
    ]


def test_selects_best_candidate_per_metric(spark, data_dir, cars):
    best_candidates = tuning.grid_winner_by_metric(spark, data_dir).collect()
    cv_metrics = [
        [fold_metrics(cars, penalty, fold) for fold in range(3)]
        for penalty in DEFAULT_PARAM_GRID
    ]
    assert sorted(row.metric_name for row in best_candidates) == sorted(
        cv_metrics[0][0]
    )
    for name, grid_pos, elastic_net, reg, value in best_candidates:
        means = [fmean(metrics[name] for metrics in folds) for folds in cv_metrics]
        best_score = (
            min(means)
            if "Loss" in name or "falsepositive" in name.lower()
            else max(means)
        )
        assert (elastic_net, reg) == DEFAULT_PARAM_GRID[grid_pos]
        assert [value, means[grid_pos]] == approx([best_score, best_score], abs=1e-5)


def test_resumed_search_reports_each_fit_once(spark, data_dir, cars):
    report = sorted(tuning.tune_resume_after_stop(spark, data_dir).collect())
    fold_sizes = Counter(car["fold"] for car in cars)
    expected = [
        (
            grid_pos,
            fold,
            *penalty,
            fold_sizes[fold],
            fold_metrics(cars, penalty, fold)["logLoss"],
        )
        for grid_pos, penalty in enumerate(DEFAULT_PARAM_GRID)
        for fold in range(3)
    ]
    assert np.array([row[:6] for row in report]) == approx(np.array(expected), abs=1e-5)
    best_grid_pos = (
        np.array([row.log_loss for row in report]).reshape(-1, 3).mean(axis=1).argmin()
    )
    assert [row.grid_pos for row in report if row.is_best] == [best_grid_pos] * 3


def test_successive_halving_keeps_top_third_per_stage(spark, data_dir, cars):
    trials = tuning.tune_with_early_dropping(spark, data_dir).collect()
    holdout_cars = [car for car in cars if not car["is_training"]]
    remaining_candidates = set(range(45))
    for stage, n_kept in enumerate((15, 5, 1), start=1):
        ranked = sorted(
            (row for row in trials if row.stage == stage),
            key=lambda row: (row.log_loss, row.grid_pos),
        )
        assert {row.grid_pos for row in ranked} == remaining_candidates
        assert [row for row in ranked if row.is_kept] == ranked[:n_kept]
        sample = [
            car for car in cars if car["is_training"] and car["halving_sample"] < stage
        ]
        reference = ReferenceFit(
            sample, (ranked[0].elastic_net, ranked[0].reg), encode_on=cars
        )
        assert ranked[0].n_train == len(sample)
        assert ranked[0].log_loss == approx(
            reference.metrics(holdout_cars)["logLoss"], abs=1e-4
        )
        remaining_candidates = {row.grid_pos for row in ranked[:n_kept]}
    assert [row.grid_pos for row in trials if row.is_best] == list(remaining_candidates)


def test_forward_selection_adds_best_feature_at_each_step(spark, data_dir):
    cars = filter_usable(read_rows(data_dir, "cars"), CANDIDATE_FEATURES)
    selected = []
    for row in sorted(tuning.forward_feature_selection(spark, data_dir).collect()):
        remaining = set(CANDIDATE_FEATURES) - set(selected)
        objectives = {
            name: ReferenceFit(cars, features=[*selected, name]).objective
            for name in remaining
        }
        selected.append(row.feature)
        assert (row.step, row.n_cars) == (len(selected), len(cars))
        assert [row.objective, objectives[row.feature]] == approx(
            [min(objectives.values())] * 2
        )
    assert sorted(selected) == sorted(CANDIDATE_FEATURES)
