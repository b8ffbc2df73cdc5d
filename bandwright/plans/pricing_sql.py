"""DuckDB SQL reference queries for `plans.pricing`."""

from bandwright.cars import FEATURE_COLUMNS
from bandwright.plans.inputs_sql import (
    PREDICTIONS,
    PREDICTIONS_AS_OF,
    FEATURE_LIST,
    IS_COMPLETE,
    LATEST_MODEL,
    PRICED_PREDICTIONS,
    REQUESTS,
    TRUE_BANDS,
    score_sql,
)

PREDICT_PRICE_RANGE = (
    f"SELECT request_id, status, predicted_band, price_range FROM {PRICED_PREDICTIONS}"
)

REQUIRED_VALID = (
    f"SELECT request_id, {FEATURE_LIST} FROM {REQUESTS} WHERE {IS_COMPLETE}"
)

_MISSING = ", ".join(f"if({name} <> '', NULL, '{name}')" for name in FEATURE_COLUMNS)

REQUIRED_REJECTED = f"""
SELECT request_id, dealer_id,
    concat_ws(',', {_MISSING}) AS missing_features, list_count([{_MISSING}])::INT AS n_missing
FROM {REQUESTS} WHERE NOT {IS_COMPLETE}
"""

PRICE_RANGE_LOOKUP = """
SELECT car_id, buying, price_range, band IS NOT NULL AS is_mapped
FROM cars LEFT JOIN price_ranges ON band = buying
"""

SCORE_CLASS_PROBABILITIES = f"""
SELECT request_id, unnest(labels) AS band, unnest(scores) AS raw_score, unnest(probabilities) AS probability
FROM {PREDICTIONS} WHERE status = 'ok'
"""

EXPLAIN_PREDICTIONS = f"""
WITH ranked AS (
    SELECT *, list_sort(list_transform(scores, lambda s, k: {{'worse': -s, 'k': k}})) AS ranking
    FROM {PREDICTIONS} WHERE status = 'ok'
), split AS (
    SELECT *, list_transform(features, lambda f, i:
        scaled[i] * (f.weights[ranking[1].k] - f.weights[ranking[2].k])) AS parts
    FROM ranked
)
SELECT request_id, predicted_band, labels[ranking[2].k] AS runner_up,
    ranking[2].worse - ranking[1].worse AS margin,
    features[list_position(parts, list_max(parts))].name AS top_feature,
    list_max(parts) AS top_contribution
FROM split
"""

# Features that the model does not use get a placeholder value during scoring.
_LEVELS = ", ".join(
    f"unnest(coalesce(list_filter(features, lambda f: f.name = '{name}')[1].levels, ['any'])) AS t_{name}({name})"
    for name in FEATURE_COLUMNS
)
_USED_VALUES = ", ".join(
    f"if(list_contains(list_transform(features, lambda f: f.name), '{name}'), {name}, NULL) AS {name}"
    for name in FEATURE_COLUMNS
)

PROFILE_PRICE_TABLE = f"""
WITH profiles AS (SELECT {_USED_VALUES}, predicted_band, confidence FROM {score_sql(f"{LATEST_MODEL}, {_LEVELS}")}),
demand AS (
    SELECT *, count(*) AS n FROM (SELECT {_USED_VALUES} FROM {REQUESTS}, {LATEST_MODEL} WHERE {IS_COMPLETE})
    GROUP BY ALL
)
SELECT p.*, price_range, coalesce(n, 0) AS n_requests
FROM profiles p
LEFT JOIN price_ranges ON band = predicted_band
LEFT JOIN demand d ON {" AND ".join(f"p.{name} IS NOT DISTINCT FROM d.{name}" for name in FEATURE_COLUMNS)}
"""

DEALER_PRICE_MIX = f"""
SELECT dealer_id, predicted_band, price_range, count(*) AS n_requests,
    count(*) / sum(count(*)) OVER (PARTITION BY dealer_id) AS dealer_share, avg(confidence) AS mean_confidence
FROM {PRICED_PREDICTIONS} WHERE status = 'ok' GROUP BY dealer_id, predicted_band, price_range
"""

LEAST_CERTAIN_PER_DEALER = f"""
SELECT dealer_id,
    (row_number() OVER (PARTITION BY dealer_id ORDER BY round(confidence, 9), request_id))::INT AS review_rank,
    request_id, predicted_band, confidence
FROM {PREDICTIONS} WHERE status = 'ok' AND dealer_id IS NOT NULL QUALIFY review_rank <= 10
"""

REPLAY_REQUESTS_AS_OF = (
    f"SELECT request_id, model_id, status, predicted_band FROM {PREDICTIONS_AS_OF}"
)

SCORE_DAILY_INCREMENTS = f"""
SELECT received_at::DATE AS received_day, coalesce(predicted_band, status) AS answer, price_range,
    count(*) AS n_requests
FROM {PRICED_PREDICTIONS} GROUP BY ALL
"""

ESTIMATE_REJECTED_REQUESTS = f"""
WITH rejected AS (SELECT request_id, codes AS asked FROM {PREDICTIONS} WHERE status <> 'ok'),
peers AS (
    SELECT codes, labels, probabilities, count(*) AS n FROM {score_sql(f"cars, {LATEST_MODEL}")}
    WHERE status = 'ok' GROUP BY ALL
),
means AS (
    SELECT asked, k, labels[k] AS band, sum(n)::BIGINT AS n_peers, sum(n * probabilities[k]) / sum(n) AS confidence
    FROM (SELECT DISTINCT asked FROM rejected), peers, range(1, 5) AS positions(k)
    WHERE NOT list_contains(list_transform(asked, lambda own, i: coalesce(own = codes[i], true)), false)
    GROUP BY ALL
),
best AS (FROM means QUALIFY row_number() OVER (PARTITION BY asked ORDER BY round(confidence, 9) DESC, k) = 1)
SELECT request_id, (len(rejected.asked) - list_count(rejected.asked))::INT AS n_unknown,
    coalesce(n_peers, 0) AS n_peers, band AS estimated_band, confidence, price_range
FROM rejected LEFT JOIN best ON rejected.asked IS NOT DISTINCT FROM best.asked LEFT JOIN price_ranges USING (band)
"""

QUOTE_BAND_SETS = f"""
WITH per_band AS (
    SELECT request_id, predicted_band, unnest(labels) AS band, unnest(probabilities) AS probability
    FROM {PREDICTIONS} WHERE status = 'ok'
),
calibration AS (
    SELECT coalesce(list(probability ORDER BY probability)[(count(*) + 1) // 10], 0) AS threshold
    FROM per_band JOIN {TRUE_BANDS} USING (request_id) WHERE band = buying
)
SELECT request_id, band, band = predicted_band AS is_predicted, probability, threshold, price_range
FROM per_band LEFT JOIN price_ranges USING (band), calibration
WHERE is_predicted OR round(probability, 9) >= round(threshold, 9)
"""
