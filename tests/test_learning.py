"""Tests that fits meet optimality conditions, match Spark ML on unaggregated rows and are partition-independent."""

import logging
import subprocess
import sys
import tracemalloc
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import functions as F
from pytest import approx

from bandwright.cars import (
    BANDS,
    FEATURE_COLUMNS,
    PRICE_TASK,
    DEFAULT_PARAM_GRID,
    DEFAULT_PENALTY,
)
from bandwright.functions.metrics import METRIC_NAMES, is_larger_better, metric_map
from bandwright.functions.text import string_to_index
from bandwright.learning import newton
from bandwright.learning.encoded_sets import EncodedSets
from bandwright.learning.training_sets import TrainingSets, fit_model
from bandwright.learning.tuning import CrossValidation, argsort_by_metric
from bandwright.limits import BROADCAST_BYTES, MODEL_BYTES, SORT_BYTES
from bandwright.model import NoTrainingRowsError, Penalty, Task, penalty_grid
from bandwright.operators.demand import price_table
from bandwright.operators.evaluation import compare_models, grade, metric_report
from bandwright.operators.monitoring import find_swapped_inputs, weekly_accuracy
from bandwright.operators.requests import predict_as_of
from bandwright.operators.scoring import score, score_by_key
from bandwright.sources.models import ModelFolder
from bandwright.sources.spark_ml import load_pipeline, save_pipeline
from tests.brute_force import ReferenceFit, softmax
from tests.samples import ECHO_MODEL, make_car, learnable_cars, make_outcome, request
from tests.support import collect_by_key, make_df, sorted_rows

# Regularization strong enough for Spark ML to converge in a few iterations.
STRONG_PENALTY = Penalty(elastic_net=0.25, reg=0.1)


@st.composite
def problems(draw):
    """Generate small classification datasets, including separable ones and ones with constant or duplicate features."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    n_rows = draw(st.integers(1, 60))
    n_classes = draw(st.sampled_from([1, 2, 4]))
    x = rng.integers(4, size=(draw(st.sampled_from([1, 6])), n_rows)).astype(float)
    x[-1] = x[0] if draw(st.booleans()) else 0
    noise = draw(st.sampled_from([0, 1, 100])) * rng.gumbel(size=(n_classes, n_rows))
    y = np.unique(
        (rng.normal(size=(n_classes, len(x))) @ x + noise).argmax(axis=0),
        return_inverse=True,
    )[1]
    return x, y, np.round(draw(st.sampled_from([1, 10**6])) ** rng.random(n_rows))


def fit_softmax(datasets, elastic_net, reg):
    """Run the `newton.minimise` iterations without Spark, on datasets padded to four classes and six features."""
    fits, blocks = [], {}
    for set_id, (x, y, counts) in enumerate(datasets):
        initial_coefs = np.zeros((4, 7))
        initial_coefs[:, 0] = [
            np.log(counts[y == k].sum()) if k in y else newton.NO_INTERCEPT
            for k in range(4)
        ]
        cells = np.vstack(
            [y, counts, 0 * y, x, np.zeros((6 - len(x), len(y)))]
        ).T.astype(int)
        blocks[set_id] = [
            block.tolist() for block in np.array_split(cells, min(len(y), 2))
        ]
        fit = {
            "set": set_id,
            "candidate": 0,
            "n_train": counts.sum(),
            "elastic_net": elastic_net,
            "reg": reg,
        }
        fit |= {
            "scales": np.ones(6),
            "coefficients": initial_coefs.ravel(),
            "step": np.zeros(28),
            "promised": 0.0,
        }
        fits.append(fit | {"objectives": [np.inf], "is_converged": False})
    for _ in range(newton.MAX_ITERATIONS):
        pending, fits = [fit for fit in fits if not fit["is_converged"]], [
            fit for fit in fits if fit["is_converged"]
        ]
        rows = [
            fit | {"block": i, "cells": cells}
            for fit in pending
            for i, cells in enumerate(blocks[fit["set"]])
        ]
        sums = newton._sum_block_batches(
            [pa.RecordBatch.from_pylist(rows)] if rows else []
        )
        fits += [
            fit
            for batch in newton._newton_step_batches(sums)
            for fit in batch.to_pylist()
        ]
    for (x, y, _), fit in zip(datasets, sorted(fits, key=lambda fit: fit["set"])):
        coefficients = np.reshape(fit["coefficients"], (4, 7))[
            : y.max() + 1, : len(x) + 1
        ]
        yield coefficients[:, 0], coefficients[:, 1:], fit["objectives"]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(problems(), min_size=1),
    st.sampled_from([0, 0.5, 1]),
    st.sampled_from([0, 2e-4, 0.01, 5]),
)
def test_newton_meets_optimality_conditions(datasets, elastic_net, reg):
    for (x, y, counts), (intercepts, weights, history) in zip(
        datasets, fit_softmax(datasets, elastic_net, reg), strict=True
    ):
        residuals = (
            (softmax(intercepts[:, None] + weights @ x) - np.eye(y.max() + 1)[:, y])
            * counts
            / counts.sum()
        )
        gradient = residuals @ x.T + reg * (1 - elastic_net) * weights
        l1 = reg * elastic_net
        kkt_violation = np.where(
            weights == 0,
            np.abs(gradient) - l1,
            np.abs(gradient + l1 * np.sign(weights)),
        )
        assert max(kkt_violation.max(), np.abs(residuals.sum(axis=1)).max()) < 1e-4
        assert history == sorted(history, reverse=True)


def test_fit_on_aggregated_counts_matches_spark_ml_on_raw_rows(spark):
    cars = make_df(spark, "cars", learnable_cars(400)).coalesce(1)
    code_cols = [f"{name}_code" for name in FEATURE_COLUMNS]
    stages = [
        StringIndexer(
            inputCols=["buying", *FEATURE_COLUMNS], outputCols=["label", *code_cols]
        ),
        VectorAssembler(inputCols=code_cols, outputCol="codes"),
        StandardScaler(inputCol="codes", outputCol="features"),
        LogisticRegression(
            elasticNetParam=STRONG_PENALTY.elastic_net, regParam=STRONG_PENALTY.reg
        ),
    ]
    indexer, _, scaler, regression = Pipeline(stages=stages).fit(cars).stages

    model = fit_model(cars, PRICE_TASK, STRONG_PENALTY)

    assert [model.labels, *(feature.levels for feature in model.features)] == list(
        map(tuple, indexer.labelsArray)
    )
    assert [feature.deviation for feature in model.features] == approx(
        scaler.std.toArray()
    )
    assert model.intercepts == approx(regression.interceptVector.toArray(), abs=1e-3)
    assert np.transpose([f.weights for f in model.features]) == approx(
        regression.coefficientMatrix.toArray(), abs=1e-3
    )


def test_fits_are_independent_of_partitioning(spark, configured):
    rows = [
        row | {"dealer_id": int(row["car_id"] < 20)} for row in learnable_cars(1500)
    ]
    cars = make_df(
        spark, "cars", [*rows, make_car(9000, doors="held out only", dealer_id=0)]
    )

    def collect_fits(n_partitions, limits):
        with configured({"spark.sql.shuffle.partitions": n_partitions, **limits}):
            splits = {"train": "car_id < 1200", "test": "car_id >= 1200"}
            training_sets = TrainingSets(
                cars.repartition(n_partitions), PRICE_TASK, "dealer_id", **splits
            )
            metrics = {split: metric_map(METRIC_NAMES, split) for split in splits}
            evaluated_fits = training_sets.fit(
                DEFAULT_PARAM_GRID, with_levels=True
            ).withColumns(metrics)
            return evaluated_fits.orderBy("dealer_id", "candidate").collect()

    low_limits = {
        BROADCAST_BYTES.key: 100,
        SORT_BYTES.key: 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
    }
    for baseline, distributed in zip(
        collect_fits(1, {}), collect_fits(8, low_limits), strict=True
    ):
        assert baseline[:-2] == distributed[:-2] and baseline.is_converged
        assert (baseline.train, baseline.test) == (
            approx(distributed.train),
            approx(distributed.test),
        )


def test_training_set_is_distributed_across_tasks(spark):
    feature_exprs = (
        f"string(id DIV {7**position} % 7) AS {name}"
        for position, name in enumerate(FEATURE_COLUMNS)
    )
    cells = spark.range(7**5).selectExpr(
        "0 set",
        "'low' buying",
        *feature_exprs,
        "1L n_encode",
        "1L n_train",
        "0L n_test",
    )
    blocks = EncodedSets(cells, PRICE_TASK, min_rows=0).blocks
    partition_stats = (
        blocks.groupBy(F.spark_partition_id())
        .agg(F.sum(F.size("cells")), F.max(F.size("cells")))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_stats) == 7**5
        and max(row[2] for row in partition_stats) < 512
    )
    assert len(partition_stats) >= min(4, spark.sparkContext.defaultParallelism)


def test_newton_step_memory_is_bounded_as_batch_size_grows():
    fit = {
        "candidate": 0,
        "n_train": 4,
        "elastic_net": 0.5,
        "reg": 0.1,
        "scales": np.ones(5),
        "promised": 0.0,
    }
    fit |= {
        "coefficients": np.zeros(24),
        "step": np.zeros(24),
        "objectives": [np.inf],
        "is_converged": False,
    }
    block = {"block": 0, "cells": [[k, 1, 0, k, k % 2, 0, 1, k // 2] for k in range(4)]}

    def measure_peak_bytes(n_fits):
        batch = pa.RecordBatch.from_pylist(
            [{"set": set_id} | fit | block for set_id in range(n_fits)]
        )
        sums = pa.Table.from_batches(
            newton._sum_block_batches([batch])
        ).combine_chunks()
        tracemalloc.start()
        try:
            assert sum(map(len, newton._sum_block_batches([batch]))) == n_fits
            assert (
                sum(map(len, newton._newton_step_batches(sums.to_batches()))) == n_fits
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(2400) < 1.5 * measure_peak_bytes(600)


def test_unconverged_fits_are_reported_at_iteration_limit(spark, monkeypatch, caplog):
    monkeypatch.setattr(newton, "MAX_ITERATIONS", 2)
    training_sets = TrainingSets(
        make_df(spark, "cars", learnable_cars(100)), PRICE_TASK
    )
    with caplog.at_level(logging.WARNING, "bandwright"):
        fits = training_sets.fit(
            [*DEFAULT_PARAM_GRID[:2], Penalty(1, 100)], with_tallies=False
        )
    assert sorted_rows(fits, "candidate", "is_converged") == [
        (0, False),
        (1, False),
        (2, True),
    ]
    assert "2 fits had not converged" in caplog.text


def test_single_class_is_predicted_with_full_confidence(spark):
    cars = make_df(spark, "cars", [make_car(1, "high"), make_car(2, "high", doors="2")])
    model = fit_model(cars, PRICE_TASK, DEFAULT_PENALTY)
    assert set(
        score(cars, model).select("predicted_label", "confidence").collect()
    ) == {("high", 1)}


def test_separable_data_has_zero_training_error(spark):
    cars = make_df(
        spark,
        "cars",
        [row | {"buying": row["maintenance"]} for row in learnable_cars(200)],
    )
    scored = score(cars, fit_model(cars, PRICE_TASK, Penalty(0, 0)))
    assert all(row.predicted_label == row.buying for row in scored.collect())


def test_scoring_matches_reference_when_vocabulary_is_too_large_to_inline(spark):
    rows = [
        row | {"doors": f"d{row['car_id'] ** 2 % 199}"} for row in learnable_cars(300)
    ]
    cars = make_df(
        spark,
        "cars",
        [*rows, make_car(-1, None, doors="new"), make_car(-2, None, doors=None)],
    )
    reference = ReferenceFit(rows)
    model = fit_model(cars, PRICE_TASK, DEFAULT_PENALTY)
    scored = collect_by_key(score(cars, model), "car_id")
    assert (len(model.features[1].levels), len(scored)) == (100, 302)
    assert all(reference.accepts(row, row.predicted_label) for row in scored.values())


def test_oversized_vocabularies_are_saved_and_applied_as_tables(
    spark, configured, models
):
    rows = [
        row | {"doors": f"d{i**2 % 199}", "safety": f"s{i**2 % 61}"}
        for i, row in enumerate(learnable_cars(300))
    ]
    unscorable = [
        make_car(-1, None, doors="new", safety="s1"),
        make_car(-2, None, doors="d1", safety=None),
    ]
    cars = make_df(spark, "cars", rows + unscorable)
    with configured({MODEL_BYTES.key: 2000, BROADCAST_BYTES.key: 300}):
        models.save(fit_model(cars, PRICE_TASK, STRONG_PENALTY))
        model = models.load()
        scored = collect_by_key(score(cars, model), "car_id")

    table_paths = {
        feature.name: feature.levels_table
        for feature in model.features
        if not feature.levels
    }
    assert list(table_paths) == ["doors", "safety"] and all(
        models.path in path for path in table_paths.values()
    )
    assert scored[-1].predicted_label is scored[-2].predicted_label is None
    reference = ReferenceFit(rows, STRONG_PENALTY)
    for row in rows:
        actual = scored[row["car_id"]]
        assert actual.code_1 / model.features[1].deviation == approx(
            reference.scaled["doors"][row["doors"]]
        )
        assert dict(zip(actual.labels, actual.probabilities)) == approx(
            reference.probabilities(row), abs=1e-3
        )


def test_reports_match_for_inline_and_table_backed_vocabularies(
    spark, configured, tmp_path
):
    rows = [
        row | {"doors": f"d{i**2 % 199}"} for i, row in enumerate(learnable_cars(300))
    ]
    task = Task("buying", BANDS, ("doors", "safety"))
    cars = make_df(spark, "cars", rows)
    inputs = [{"doors": row["doors"], "safety": row["safety"]} for row in rows] + [
        {"doors": "low", "safety": "d1"}
    ]
    requests = make_df(
        spark,
        "price_requests",
        [request(i, datetime(2999, 1, 1), **fields) for i, fields in enumerate(inputs)],
    )
    outcomes = make_df(
        spark,
        "request_outcomes",
        [make_outcome(i, i, row["buying"]) for i, row in enumerate(rows)],
    )

    def collect_reports(limit):
        models = ModelFolder(spark, f"{tmp_path}/{limit}")
        with configured({MODEL_BYTES.key: limit}):
            models.save(fit_model(cars, task, DEFAULT_PENALTY))
            model = models.load()
            dealer_models = TrainingSets(cars, task, "dealer_id").fit(
                [STRONG_PENALTY], with_levels=True
            )
            assert all(
                bool(feature.levels_table) == (limit == 0) for feature in model.features
            )
            save_pipeline(spark, model, f"{tmp_path}/published")
            reports = (
                predict_as_of(requests, models),
                weekly_accuracy(requests, outcomes, models),
                compare_models(cars, models.history(), PRICE_TASK).select(
                    "accuracy", F.round("log_loss", 9)
                ),
                price_table(requests, model, make_df(spark, "price_ranges", [])),
                find_swapped_inputs(requests, model),
                score_by_key(cars, dealer_models, "dealer_id", task).select(
                    "car_id", "confidence"
                ),
            )
            return load_pipeline(f"{tmp_path}/published"), *map(sorted_rows, reports)

    inline_results = collect_reports(MODEL_BYTES.default)
    assert all(inline_results) and collect_reports(0) == inline_results


@pytest.mark.parametrize(("encode_on_all", "is_known"), [(True, True), (False, False)])
def test_vocabulary_includes_holdout_values_only_with_encode_on_all(
    spark, encode_on_all, is_known
):
    cars = make_df(
        spark, "cars", [*learnable_cars(60), make_car(-1, doors="held out only")]
    )
    cars_with_folds = cars.withColumn(
        "fold", F.expr("if(car_id < 0, NULL, car_id % 2)")
    )
    result = CrossValidation(
        cars_with_folds, PRICE_TASK, 2, encode_on_all=encode_on_all
    ).refit(STRONG_PENALTY)
    assert ("held out only" in result.model.features[1].levels) == is_known
    assert (
        result.n_train,
        result.n_holdout,
        result.holdout["accuracy"] is not None,
    ) == (60, 1, is_known)


def test_metrics_match_spark_ml_evaluator(spark):
    cars = make_df(
        spark,
        "cars",
        [row for row in learnable_cars(300) if row["maintenance"] != "vhigh"],
    ).coalesce(1)
    scored = score(cars, ECHO_MODEL)
    metrics = dict(
        metric_report(
            grade(scored, "buying"), ECHO_MODEL.labels, METRIC_NAMES
        ).collect()
    )
    evaluator_input = scored.select(
        string_to_index(ECHO_MODEL.labels, "buying").cast("double").alias("label"),
        F.col("prediction").cast("double"),
        array_to_vector("probabilities").alias("probability"),
    )
    assert len(metrics) == 14
    for name, value in metrics.items():
        evaluator = MulticlassClassificationEvaluator(metricName=name)
        assert (value, is_larger_better(name)) == (
            approx(evaluator.evaluate(evaluator_input)),
            evaluator.isLargerBetter(),
        )


def test_unknown_metric_raises(spark):
    evaluated_df = grade(score(make_df(spark, "cars", []), ECHO_MODEL), "buying")
    with pytest.raises(ValueError, match="unknown metric 'F1'"):
        metric_report(evaluated_df, BANDS, ["F1"])


def test_penalty_grid_order_matches_spark_ml(spark):
    regression = LogisticRegression()
    builder = (
        ParamGridBuilder()
        .addGrid(regression.elasticNetParam, [1, 0.5])
        .addGrid(regression.regParam, [3, 1, 2])
    )
    assert list(penalty_grid([1, 0.5], [3, 1, 2])) == [
        tuple(param_map.values()) for param_map in builder.build()
    ]


def test_metric_ties_are_broken_by_candidate_order():
    values = [None, 0.2, 0.7, 0.7, 0.2]
    assert argsort_by_metric(values, "f1") == [2, 3, 1, 4, 0]
    assert argsort_by_metric(values, "logLoss") == [1, 4, 2, 3, 0]


def test_training_raises_without_usable_rows(spark):
    with pytest.raises(NoTrainingRowsError):
        fit_model(
            make_df(spark, "cars", [make_car(1, "Low"), make_car(2, doors="")]),
            PRICE_TASK,
            STRONG_PENALTY,
        )


@pytest.mark.parametrize(
    "features", [(), ("colour",), ("dealer_id",), ("doors", "doors"), ("buying",)]
)
def test_task_is_validated_against_schema(spark, features):
    with pytest.raises(ValueError):
        fit_model(
            make_df(spark, "cars", [make_car(1)]),
            Task("buying", BANDS, features),
            STRONG_PENALTY,
        )


def test_executor_function_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['bandwright'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(newton._sum_block_batches)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
