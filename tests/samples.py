"""Small synthetic tables for the tests. Many string values are deliberately malformed."""

import random
from dataclasses import asdict
from datetime import datetime, timedelta

from bandwright.cars import BANDS, CSV_COLUMNS, FEATURE_COLUMNS
from bandwright.model import Feature, Model

TYPICAL_VALUES = {
    "maintenance": ("low", "med", "high", "vhigh"),
    "doors": ("4", "2", "5more", "3"),
    "person": ("4", "more", "2"),
    "lug_boot_size": ("small", "med", "big"),
    "safety": ("high", "med", "low"),
    "car_class": ("unacc", "acc", "good", "vgood"),
}

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    " low",
    "MED",
    "NULL",
    "it's",
    "a\\b",
    "méd",
    "x" * 3000,
    "４",
    "\U0001f697",
)

PRICE_RANGES = [
    {"band": "low", "price_range": "cheap"},
    {"band": "med", "price_range": None},
    {"band": "high", "price_range": "dear"},
    {"band": "VHigh", "price_range": "never matched"},
]

# Predicts the band with the same name as the maintenance value.
ECHO_MODEL = Model(
    0.5,
    0.001,
    labels=("low", "med", "high", "vhigh"),
    intercepts=(0.0, -1.0, -4.0, -9.0),
    features=(
        Feature(
            "maintenance", TYPICAL_VALUES["maintenance"], 0.5, (0.0, 1.0, 2.0, 3.0)
        ),
    ),
)

# The first timestamp falls in a daylight saving gap in the test session's time zone.
TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 10),
    datetime(2025, 3, 9, 23, 59, 59, 999999),
    datetime(2025, 3, 10),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2024, 12, 31, 23, 59, 59),
]


def plain(**values):
    return {name: levels[0] for name, levels in TYPICAL_VALUES.items()} | values


def make_car(car_id, buying="low", **values):
    return plain(car_id=car_id, buying=buying, **values)


def request(request_id, received_at=datetime(2025, 1, 1), **values):
    return plain(request_id=request_id, received_at=received_at, **values)


def make_outcome(outcome_id, request_id, buying, day=1):
    confirmed_at = datetime(2025, 2, day)
    return {
        "outcome_id": outcome_id,
        "request_id": request_id,
        "buying": buying,
        "confirmed_at": confirmed_at,
    }


def saved(model_id, saved_at, model):
    return {"model_id": model_id, "saved_at": saved_at, **asdict(model)}


def learnable_cars(count, seed=0):
    """Generate cars whose band is a noisy function of maintenance and safety."""
    rng = random.Random(seed)
    cars = []
    for car_id in range(count):
        values = {
            name: rng.choices(levels, range(2 * len(levels), 0, -2))[0]
            for name, levels in TYPICAL_VALUES.items()
        }
        score = (
            TYPICAL_VALUES["maintenance"].index(values["maintenance"])
            - TYPICAL_VALUES["safety"].index(values["safety"]) / 2
        )
        band = ("low", "med", "high", "vhigh")[
            min(3, max(0, int(score + rng.gauss(0.9, 0.6))))
        ]
        cars.append(make_car(car_id, band, dealer_id=car_id % 3, **values))
    return cars


def edge_case_tables():
    """Build input tables with nulls, near-duplicate strings, ties, duplicate rows and boundary timestamps."""
    rng = random.Random(7)

    def random_category(levels):
        return rng.choice(EDGE_CASE_STRINGS if rng.random() < 0.08 else levels)

    def random_attributes():
        return {
            name: random_category(levels) for name, levels in TYPICAL_VALUES.items()
        } | {"dealer_id": rng.choice([None, 1, 1, -2])}

    listing_times = [
        None,
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 2, 29),
        datetime(2024, 6, 1),
    ]
    cars = [
        make_car(
            7 * i - 500,
            random_category(BANDS),
            trim_code=random_category([f"T{i % 90}", "hot"]),
            listed_at=rng.choice(listing_times),
        )
        | random_attributes()
        for i in range(400)
    ]
    cars.append(
        make_car(-999, listed_at=datetime(2024, 4, 1), **dict.fromkeys(FEATURE_COLUMNS))
    )
    request_ids = [-(2**63), 2**63 - 1, *range(-20, 150), *range(4000, 400_000, 3001)]
    requests = [
        request(i, rng.choice(TIMES), **random_attributes()) for i in request_ids
    ]
    requests += [
        request(-30, doors="high", safety="4"),
        request(-31, doors="big", lug_boot_size="2", dealer_id=1),
    ]
    delays = [
        None,
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=-9),
    ]
    for row in requests:
        delay = rng.choice(delays)
        row["requested_at"] = None if delay is None else row["received_at"] - delay
    outcomes = [
        make_outcome(i, rng.choice([*request_ids, 999]), random_category(BANDS))
        | {"confirmed_at": rng.choice(TIMES[:3])}
        for i in range(500)
    ]
    return {
        "cars": cars,
        "car_lines": _edge_case_lines(cars),
        "price_requests": [
            *requests,
            *rng.choices(requests, k=30),
            *[requests[5]] * 150,
        ],
        "request_outcomes": [*outcomes, *rng.choices(outcomes, k=30)],
        "saved_models": _edge_case_models(rng),
        "price_ranges": PRICE_RANGES,
    }


def training_tables():
    """Extend the edge-case tables with learnable training data, a third of it from a single dealer."""
    tables = edge_case_tables()
    listing_times = [datetime(2024, month, 15) for month in (1, 2, 6, 7)]
    for row in learnable_cars(900):
        car_id = row["car_id"]
        dealer_id = (
            10
            if car_id % 3 == 0
            else 11 + min(car_id // 100, 4) if car_id < 860 else 20 + car_id % 2
        )
        tables["cars"].append(
            row
            | {
                "car_id": 10_000 + car_id,
                "dealer_id": dealer_id,
                "listed_at": listing_times[car_id % 4],
            }
        )
    tables["cars"] += [
        make_car(20_000 + i, dealer_id=30, listed_at=listing_times[3], doors="sliding")
        for i in range(55)
    ]
    tables["car_lines"] = _edge_case_lines(tables["cars"])
    tables["price_requests"] += [
        row
        | {
            "request_id": 500_000 + i,
            "dealer_id": 10 + i % 12,
            "received_at": TIMES[i % len(TIMES)],
        }
        for i, row in enumerate(learnable_cars(200, seed=1))
    ]
    tables["run_settings"] = [
        run("by_recall"),
        run(
            "../by loss",
            elastic_net_params=" 0",
            metric_name="logLoss",
            fold_count="2",
            feature_cols="person,safety",
        ),
        run("by_false_alarms", metric_name="falsePositiveRateByLabel", fold_count=" 4"),
        run("padded_name", feature_cols="maintenance, doors"),
        {"run_name": "unset"},
    ]
    return tables


def run(name, **settings):
    list_defaults = {
        "elastic_net_params": "0.25,1",
        "reg_params": "0.4,3e-3",
        "feature_cols": ",".join(FEATURE_COLUMNS),
    }
    return {
        "run_name": name,
        "metric_name": "weightedRecall",
        "fold_count": "3",
        **list_defaults,
    } | settings


def _edge_case_lines(cars):
    edge_lines = [
        "",
        " \t ",
        ",,,,,,",
        '""',
        "low",
        "# a comment",
        ",".join(CSV_COLUMNS),
        "low;low;4;4;small;high;acc",
        "low,low,4,4,small,high,acc,",
        'low,low,4,"more, folding",small,high,acc',
        '"low","low","4","","small","high","acc","a,b",","',
        '"low,med"," ",4',
        "med,low,4,4,small,high,acc" + ",x" * 30_000,
    ]
    car_lines = [",".join(row[name] or "" for name in CSV_COLUMNS) for row in cars]
    files = {
        "a.csv": car_lines[:300] + edge_lines,
        "b_1.csv": car_lines[300:],
        "B_1.csv": car_lines[300:],
        "blank.csv": ["", " "],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_id": i, "file_name": name, "line_text": line}
        for i, (name, line) in enumerate(lines)
    ]


def _edge_case_models(rng):
    def random_model(feature_names, scale, intercepts=(0.3, 0.1, 0.3, -1.0)):
        features = [
            Feature(
                name,
                (
                    *rng.sample(TYPICAL_VALUES[name], len(TYPICAL_VALUES[name])),
                    *rng.sample(EDGE_CASE_STRINGS[2:], 4),
                ),
                0.0 if name == "doors" else rng.uniform(0.5, 2),
                tuple(rng.gauss(0, scale) for _ in BANDS),
            )
            for name in feature_names
        ]
        return Model(
            rng.random(),
            rng.random(),
            tuple(rng.sample(BANDS, 4)),
            intercepts,
            tuple(features),
        )

    return [
        saved(9, datetime(2025, 1, 1), random_model(FEATURE_COLUMNS, scale=0)),
        saved(4, datetime(2025, 2, 1), random_model(FEATURE_COLUMNS[::-1], scale=500)),
        saved(
            6,
            datetime(2025, 3, 9, 3),
            random_model(("safety", "doors", "car_class", "maintenance"), scale=1),
        ),
        saved(5, datetime(2025, 3, 9, 3), ECHO_MODEL),
    ]
