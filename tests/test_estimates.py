"""Test that sketches, bootstrap intervals and random splits are within tolerance of reference results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from pytest import approx

from bandwright.functions.sampling import assign_training_fold
from bandwright.operators.profiling import (
    estimate_vocabulary_sizes,
    estimate_frequent_values,
)
from bandwright.plans import evaluation, features, monitoring, profiling
from bandwright.plans.inputs_sql import (
    PREDICTIONS,
    LATEST_MODEL,
    USABLE_CARS,
    score_sql,
)
from tests.brute_force import classification_metrics
from tests.support import collect_by_key, read_rows, run_sql, write_tables


def test_vocabulary_sizes(spark, data_dir):
    tables = {name: read_rows(data_dir, name) for name in ("cars", "price_requests")}
    sizes = profiling.approx_vocab_sizes(spark, data_dir).collect()
    assert len({row[:2] for row in sizes}) == 13
    for table, column, n_values, estimate in sizes:
        values = [row[column] for row in tables[table] if row[column] is not None]
        assert n_values == len(values)
        assert estimate == approx(len(set(values)), rel=0.03)


def test_frequent_trims(spark, data_dir):
    counts = Counter(
        car["trim_code"] for car in read_rows(data_dir, "cars") if car["trim_code"]
    )
    estimates = dict(profiling.approx_frequent_trims(spark, data_dir).collect())
    threshold = 0.001 * counts.total()
    assert {
        trim for trim, count in counts.items() if count >= threshold
    } <= estimates.keys()
    assert all(counts[trim] >= threshold / 2 for trim in estimates)
    assert estimates == approx(
        {trim: counts[trim] for trim in estimates}, abs=threshold / 2
    )


def test_sketches_handle_cardinality_far_above_capacity(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 90 = 1 THEN 'warm' WHEN id % 210 = 2 THEN '' ELSE string(id) END"
    df = spark.range(0, 189_000, numPartitions=7).selectExpr(f"{value_expr} AS value")
    assert dict(estimate_frequent_values(df, "value", 0.01).collect()) == approx(
        {"hot": 63_000, "warm": 2100}, abs=945
    )
    [size] = estimate_vocabulary_sizes(df, ["value"]).collect()
    assert size.approx_categories == approx(123_003, rel=0.03)


def test_sketches_handle_empty_input(spark, tmp_path):
    empty_dir = write_tables(tmp_path)
    assert {
        row[2:] for row in profiling.approx_vocab_sizes(spark, empty_dir).collect()
    } == {(0, 0)}
    assert profiling.approx_frequent_trims(spark, empty_dir).collect() == []


def test_confidence_quantiles(spark, data_dir):
    confidences_by_band = defaultdict(list)
    sql = f"SELECT predicted_band, confidence FROM {PREDICTIONS} WHERE status = 'ok' ORDER BY confidence"
    for prediction in run_sql(sql, data_dir).to_pylist():
        confidences_by_band[prediction["predicted_band"]].append(
            prediction["confidence"]
        )
    quantiles = monitoring.approx_confidence_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == sorted(
        product(confidences_by_band, (5, 25, 50, 75, 95))
    )
    for band, pct, n_requests, confidence in quantiles:
        min_rank = bisect_left(confidences_by_band[band], confidence - 1e-12) + 1
        max_rank = bisect_right(confidences_by_band[band], confidence + 1e-12)
        tolerance = 0.001 * n_requests + 1
        assert n_requests == len(confidences_by_band[band])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= n_requests * pct / 100 <= max_rank + tolerance
        )


def test_bootstrap_intervals_match_row_level_resampling(spark, data_dir):
    sql = f"SELECT buying, predicted_band FROM {score_sql(f'{USABLE_CARS}, {LATEST_MODEL}')} WHERE status = 'ok'"
    label_columns = run_sql(f"{sql} ORDER BY car_id", data_dir).to_pydict()
    actual, predicted = np.unique(list(label_columns.values()), return_inverse=True)[
        1
    ].reshape(2, -1)
    resample_indices = np.random.default_rng(1).integers(
        len(actual), size=(2000, len(actual))
    )
    bootstrap_metrics = [
        classification_metrics(actual[indices], predicted[indices], 0)
        for indices in resample_indices
    ]
    intervals = collect_by_key(
        evaluation.bootstrap_metric_intervals(spark, data_dir), "metric_name"
    )
    assert sorted(intervals) == [
        "weightedFMeasure",
        "weightedPrecision",
        "weightedRecall",
    ]
    for name, row in intervals.items():
        lower, upper = np.percentile(
            [metrics[name] for metrics in bootstrap_metrics], [2.5, 97.5]
        )
        assert row.estimate == approx(
            classification_metrics(actual, predicted, 0)[name]
        )
        assert (row.lower_end, row.upper_end) == approx(
            (lower, upper), abs=0.12 * (upper - lower)
        )


def test_assigns_every_car_to_test_set_or_training_fold(spark, data_dir):
    assignments = collect_by_key(features.split_train_test(spark, data_dir), "car_id")
    fractions = {("test", None): 0.3, **{("train", fold): 0.7 / 3 for fold in range(3)}}
    expected = {
        subset: fraction * len(assignments) for subset, fraction in fractions.items()
    }
    assert assignments.keys() == {car["car_id"] for car in read_rows(data_dir, "cars")}
    assert dict(Counter(row[1:] for row in assignments.values())) == approx(
        expected, abs=2 * len(assignments) ** 0.5
    )


def test_split_is_deterministic_per_key_and_unbiased_by_key_patterns(spark):
    def collect_folds(ids_df):
        return dict(ids_df.select("id", assign_training_fold("id", 3)).collect())

    all_folds = collect_folds(spark.range(0, 30_000, numPartitions=1))
    strided_folds = collect_folds(spark.range(0, 30_000, 10).repartition(7))
    assert strided_folds == {key: all_folds[key] for key in strided_folds}
    for subset in (strided_folds.values(), [all_folds[key] for key in range(3000)]):
        assert dict(Counter(subset)) == approx(
            {None: 900, 0: 700, 1: 700, 2: 700}, abs=100
        )
