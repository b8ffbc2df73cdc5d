"""DuckDB reference queries that define the expected results of `plans.evaluation`."""

from bandwright.cars import CANDIDATE_FEATURES
from bandwright.plans.inputs_sql import (
    LATEST_MODEL,
    USABLE_CARS,
    score_sql,
    unpivot_sql,
)


def _evaluated_cars_sql(models: str) -> str:
    return f"""(
        SELECT *, (predicted_band = buying)::INT AS hit,
            -ln(greatest(probabilities[list_position(labels, buying)], 1e-15)) AS loss
        FROM {score_sql(f"{USABLE_CARS}, {models}")} WHERE status = 'ok'
    )"""


_EVALUATION_CTES = f"""
WITH counted AS {_evaluated_cars_sql(LATEST_MODEL)},
bands AS (SELECT unnest(labels) AS band, labels[1] AS first_band FROM {LATEST_MODEL}),
against_rest AS (SELECT buying, unnest(labels) AS band, unnest(probabilities) AS p FROM counted),
per_band AS (
    SELECT band, band = first_band AS is_first,
        count(*) FILTER (buying = band) AS n_actual,
        count(*) FILTER (predicted_band = band) AS n_predicted,
        count(*) FILTER (buying = band AND predicted_band = band) AS n_hits,
        coalesce(n_hits / nullif(n_predicted, 0), 0) AS band_precision,
        coalesce(n_hits / nullif(n_actual, 0), 0) AS band_recall,
        coalesce(2 * band_precision * band_recall / nullif(band_precision + band_recall, 0), 0) AS band_f1,
        coalesce((n_predicted - n_hits) / nullif(count(*) FILTER (buying <> band), 0), 0) AS false_positive_rate
    FROM bands LEFT JOIN counted ON true GROUP BY band, first_band
)"""

_METRICS = {
    "accuracy": "(SELECT avg(hit) FROM counted)",
    "hammingLoss": "(SELECT avg(1 - hit) FROM counted)",
    "logLoss": "(SELECT avg(loss) FROM counted)",
    "f1": "weighted_avg(band_f1, n_actual)",
    "weightedFMeasure": "weighted_avg(band_f1, n_actual)",
    "weightedPrecision": "weighted_avg(band_precision, n_actual)",
    "weightedRecall": "weighted_avg(band_recall, n_actual)",
    "weightedTruePositiveRate": "weighted_avg(band_recall, n_actual)",
    "weightedFalsePositiveRate": "weighted_avg(false_positive_rate, n_actual)",
    "fMeasureByLabel": "max(band_f1) FILTER (is_first)",
    "precisionByLabel": "max(band_precision) FILTER (is_first)",
    "recallByLabel": "max(band_recall) FILTER (is_first)",
    "truePositiveRateByLabel": "max(band_recall) FILTER (is_first)",
    "falsePositiveRateByLabel": "max(false_positive_rate) FILTER (is_first)",
}

EVALUATE_METRICS = _EVALUATION_CTES + " UNION ALL ".join(
    f"SELECT '{name}' AS metric_name, if(sum(n_actual) > 0, {expr}, NULL) AS metric_value FROM per_band"
    for name, expr in _METRICS.items()
)

PER_BAND_METRICS = f"{_EVALUATION_CTES} SELECT * EXCLUDE (is_first) FROM per_band"

CONFUSION_MATRIX = f"""{_EVALUATION_CTES}
SELECT t.band AS true_band, p.band AS predicted_band,
    count(*) FILTER (c.predicted_band = p.band) AS n_cars,
    n_cars / nullif(count(c.car_id), 0) AS share_of_true
FROM bands t JOIN bands p ON true LEFT JOIN counted c ON c.buying = t.band
GROUP BY t.band, p.band
"""

SLICE_ACCURACY = f"""{_EVALUATION_CTES}
SELECT column_name, category, count(*) AS n_cars, avg(hit) AS accuracy, avg(loss) AS log_loss
FROM {unpivot_sql("counted", CANDIDATE_FEATURES)} WHERE category IS NOT NULL GROUP BY column_name, category
"""

PROBABILITY_CALIBRATION = f"""{_EVALUATION_CTES}
SELECT band, least(9, floor(10 * p))::INT AS probability_bin, count(*) AS n_cars,
    avg(p) AS mean_probability, avg((buying = band)::INT) AS observed_share
FROM against_rest GROUP BY ALL
"""

BAND_ROC_AUC = f"""{_EVALUATION_CTES},
ranked AS (
    SELECT band, buying = band AS is_positive,
        rank() OVER (PARTITION BY band ORDER BY round(p, 9))
            + (count(*) OVER (PARTITION BY band, round(p, 9)) - 1) / 2 AS mid_rank
    FROM against_rest
)
SELECT band,
    count(*) FILTER (is_positive) AS n_positive,
    count(*) FILTER (NOT is_positive) AS n_negative,
    (sum(mid_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM bands LEFT JOIN ranked USING (band) GROUP BY band
"""

COMPARE_SAVED_MODELS = f"""
WITH quality AS (
    SELECT model_id, count(*) AS n, avg(hit) AS weighted_recall, avg(loss) AS log_loss
    FROM {_evaluated_cars_sql("saved_models")} GROUP BY model_id
)
SELECT model_id, elastic_net, reg, coalesce(n, 0) AS n_cars, weighted_recall, log_loss,
    n IS NOT NULL
        AND row_number() OVER (ORDER BY weighted_recall DESC NULLS LAST, saved_at, model_id) = 1 AS is_best
FROM saved_models LEFT JOIN quality USING (model_id)
"""
