"""DuckDB SQL reference queries for the exact results of `plans.monitoring`."""

from itertools import combinations

from bandwright.cars import FEATURE_COLUMNS
from bandwright.plans.inputs_sql import (
    PREDICTIONS,
    PREDICTIONS_AS_OF,
    FEATURE_LIST,
    LATEST_MODEL,
    REQUESTS,
    TRUE_BANDS,
    score_sql,
    unpivot_sql,
)

_PREVIOUS_MODEL = "(SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1 OFFSET 1)"

RESCORE_BAND_CHANGES = f"""
SELECT coalesce(previous.predicted_band, 'unscored') AS old_band,
    coalesce(latest.predicted_band, 'unscored') AS new_band,
    count(*) AS n_requests, count(DISTINCT latest.dealer_id) AS n_dealers
FROM {PREDICTIONS} latest LEFT JOIN {score_sql(f"{REQUESTS}, {_PREVIOUS_MODEL}")} previous USING (request_id)
GROUP BY ALL
"""

UNSEEN_VALUES_REPORT = f"""
SELECT column_name AS feature, category, count(*) AS n_requests, count(DISTINCT dealer_id) AS n_dealers,
    min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
FROM {unpivot_sql(REQUESTS, FEATURE_COLUMNS)} JOIN (SELECT unnest(features) AS f FROM {LATEST_MODEL}) ON f.name = column_name
WHERE category <> '' AND NOT list_contains(f.levels, category)
GROUP BY column_name, category
"""

_SWAPPED = " UNION ALL ".join(
    f"SELECT * REPLACE ({a} AS {b}, {b} AS {a}), '{a}' AS first_feature, '{b}' AS second_feature FROM rejected"
    for a, b in combinations(FEATURE_COLUMNS, 2)
)

SWAPPED_INPUTS_REPORT = f"""
WITH rejected AS (
    SELECT * FROM {REQUESTS} WHERE request_id IN (SELECT request_id FROM {PREDICTIONS} WHERE status = 'unseen')
)
SELECT dealer_id, first_feature, second_feature, count(*) AS n_requests
FROM {score_sql(f"({_SWAPPED}), {LATEST_MODEL}")} WHERE status = 'ok' GROUP BY ALL
"""

FEATURE_DRIFT_WEEKLY = f"""
WITH asked AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, column_name, category, count(*) AS n
    FROM {unpivot_sql(REQUESTS, FEATURE_COLUMNS)} WHERE category <> '' GROUP BY ALL
), weeks AS (
    SELECT week_start, column_name, sum(n)::BIGINT AS n_requests FROM asked GROUP BY ALL
), trained AS (
    SELECT column_name, category, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM {unpivot_sql("cars", FEATURE_COLUMNS)} WHERE category <> '' GROUP BY column_name, category
), gaps AS (
    SELECT week_start, column_name, n_requests, category, abs(sum(share)) AS gap
    FROM (
        SELECT weeks.*, category, n / n_requests AS share FROM weeks JOIN asked USING (week_start, column_name)
        UNION ALL
        SELECT weeks.*, category, -share FROM weeks JOIN trained USING (column_name)
    ) GROUP BY ALL
)
SELECT week_start, column_name AS feature, n_requests,
    if(column_name IN (SELECT column_name FROM trained), sum(gap) / 2, NULL) AS distance
FROM gaps GROUP BY week_start, column_name, n_requests
"""

LIVE_ACCURACY_WEEKLY = f"""
SELECT date_trunc('week', received_at)::DATE AS week_start, model_id, count(*) AS n_scored,
    count(buying) AS n_confirmed, avg((buying = predicted_band)::INT) AS accuracy
FROM {PREDICTIONS_AS_OF} LEFT JOIN {TRUE_BANDS} USING (request_id) WHERE status = 'ok' GROUP BY ALL
"""

UPSERT_LABELLED_REQUESTS = f"""
SELECT request_id, outcome_id, buying, {FEATURE_LIST} FROM {REQUESTS} JOIN {TRUE_BANDS} USING (request_id)
"""
