"""DuckDB SQL queries that reproduce the exact final results of `plans.streams`."""

from bandwright.plans.ingest_sql import SCAN_CSV
from bandwright.plans.inputs_sql import (
    PREDICTIONS,
    IS_BAND,
    IS_COMPLETE,
    PRICED_PREDICTIONS,
    TRUE_BANDS,
)

STREAM_SCORE_REQUESTS = f"SELECT request_id, status, predicted_band, confidence, price_range FROM {PRICED_PREDICTIONS}"

STREAM_CSV_INGEST = f"WITH lines AS MATERIALIZED ({SCAN_CSV}) SELECT * FROM lines WHERE {IS_BAND} AND {IS_COMPLETE}"

STREAM_BAND_COUNTS_HOURLY = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, predicted_band, count(*) AS n_requests,
    count(*) FILTER (received_at > requested_at + INTERVAL 1 HOUR) AS n_late
FROM {PREDICTIONS} WHERE status = 'ok' AND requested_at IS NOT NULL GROUP BY ALL
"""

STREAM_REJECT_RATE_SLIDING = f"""
SELECT date_trunc('hour', received_at) - to_hours(back) AS window_start, count(*) AS n_requests,
    count(*) FILTER (status = 'missing') AS n_missing, count(*) FILTER (status = 'unseen') AS n_unseen,
    avg((status <> 'ok')::INT) AS reject_rate
FROM {PREDICTIONS}, range(6) AS hours(back) GROUP BY ALL
"""

STREAM_OUTCOME_CONFUSION = f"""
SELECT buying AS true_band, predicted_band, count(*) AS n_requests
FROM {PREDICTIONS} JOIN {TRUE_BANDS} USING (request_id) WHERE status = 'ok' GROUP BY ALL
"""
