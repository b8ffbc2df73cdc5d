"""Test reports on small inputs against hand-computed values.

For the maintenance values low, med and high, the model's odds of "high" to "low" are 1:3, 1:1 and 3:1. The other
two bands have zero probability.
"""

from datetime import date, datetime
from math import log

import pytest
from pytest import approx

from bandwright.model import Feature, Model
from bandwright.plans import evaluation, monitoring, pricing
from tests.samples import PRICE_RANGES, make_car, make_outcome, request, saved
from tests.support import collect_by_key, sorted_rows, write_tables

MODEL = Model(
    0.5,
    0.001,
    labels=("low", "high", "med", "vhigh"),
    intercepts=(0.0, -log(3), -900.0, -900.0),
    features=(
        Feature("maintenance", ("low", "med", "high"), 1.0, (0.0, log(3), 0.0, 0.0)),
    ),
)
WEEK = date(2024, 12, 30)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    cars = [
        ("low", "low"),
        ("low", "low"),
        ("high", "low"),
        ("low", "med"),
        ("high", "high"),
    ]
    maintenance_by_id = {1: "low", 2: "low", 3: "med", 4: "high"}
    requests = [
        request(request_id, maintenance=value)
        for request_id, value in [*maintenance_by_id.items(), (4, "high")]
    ]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        cars=[
            make_car(car_id, band, maintenance=value)
            for car_id, (band, value) in enumerate(cars)
        ],
        price_requests=[
            *requests,
            request(5, maintenance="4", doors="med", dealer_id=9),
            request(6, maintenance="high", safety=""),
        ],
        request_outcomes=[
            make_outcome(1, 1, "low"),
            make_outcome(2, 4, "high"),
            make_outcome(3, 4, "med", day=2),
        ],
        saved_models=[saved(1, datetime(2024, 1, 1), MODEL)],
        price_ranges=PRICE_RANGES,
    )


def test_prediction_explanation(spark, tables):
    explanations = collect_by_key(
        pricing.explain_predictions(spark, tables), "request_id"
    )
    assert explanations[4][1:] == (
        "high",
        "low",
        approx(log(3)),
        "maintenance",
        approx(2 * log(3)),
    )


def test_roc_auc_counts_ties_as_half(spark, tables):
    # The high cars, scored 1/4 and 3/4, earn 1 and 3 of their 3 pairs with the low cars, scored 1/4, 1/4 and 1/2.
    auc_by_band = dict(
        evaluation.band_roc_auc(spark, tables).select("band", "auc").collect()
    )
    assert auc_by_band == {
        "high": approx(4 / 6),
        "low": approx(4 / 6),
        "med": None,
        "vhigh": None,
    }


def test_calibration_bins_for_one_band(spark, tables):
    bins = sorted_rows(
        evaluation.probability_calibration(spark, tables)
        .filter("band = 'high'")
        .drop("band")
    )
    assert bins == [
        approx(row)
        for row in [(2, 3, 1 / 4, 1 / 3), (5, 1, 1 / 2, 0), (7, 1, 3 / 4, 1)]
    ]


def test_drift_distance_per_feature(spark, tables):
    # Maintenance is low, med and high for 3/5, 1/5 and 1/5 of the cars, and for 2/6, 1/6 and 2/6 of the requests.
    distances = dict(
        monitoring.feature_drift_weekly(spark, tables)
        .select("feature", "distance")
        .collect()
    )
    no_drift = dict.fromkeys(("lug_boot_size", "safety", "car_class"), 0)
    assert distances == approx(
        {"maintenance": 1 - 2 / 6 - 1 / 6 - 1 / 5, "doors": 1 / 6, **no_drift}
    )


def test_live_accuracy_uses_latest_outcome(spark, tables):
    assert sorted_rows(monitoring.live_accuracy_weekly(spark, tables)) == [
        (WEEK, 1, 4, 2, 0.5)
    ]


def test_counts_each_column_swap_that_makes_request_valid(spark, tables):
    swaps = sorted_rows(monitoring.swapped_inputs_report(spark, tables))
    assert swaps == [(9, "maintenance", "doors", 1), (9, "maintenance", "safety", 1)]


def test_rejected_requests_are_estimated_from_peers(spark, tables):
    assert sorted_rows(pricing.estimate_rejected_requests(spark, tables)) == [
        (5, 1, 5, "low", approx((3 * 3 / 4 + 1 / 2 + 1 / 4) / 5), "cheap"),
        (6, 0, 1, "high", approx(3 / 4), "dear"),
    ]


def test_conformal_sets_cover_all_but_one_of_nineteen_requests(spark, tmp_path):
    # The true bands have probabilities 1/4, 1/2 and 3/4 (17 times). The second smallest is the threshold.
    calibration_rows = [("low", "high"), ("med", "high"), *[("low", "low")] * 17]
    data_dir = write_tables(
        tmp_path,
        price_requests=[
            request(i, maintenance=value)
            for i, (value, _) in enumerate(calibration_rows)
        ],
        request_outcomes=[
            make_outcome(i, i, band) for i, (_, band) in enumerate(calibration_rows)
        ],
        saved_models=[saved(1, datetime(2024, 1, 1), MODEL)],
    )
    band_sets_df = (
        pricing.quote_band_sets(spark, data_dir)
        .filter("request_id < 2")
        .drop("probability", "price_range")
    )
    assert sorted_rows(band_sets_df) == [
        (0, "low", True, 0.5),
        (1, "high", False, 0.5),
        (1, "low", True, 0.5),
    ]
