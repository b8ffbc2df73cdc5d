"""Shared subqueries for the DuckDB reference queries. Input tables are registered as views with the same names."""

from collections.abc import Sequence

from bandwright.cars import BANDS, FEATURE_COLUMNS

FEATURE_LIST = ", ".join(FEATURE_COLUMNS)
IS_BAND = f"buying IN {BANDS}"
IS_COMPLETE = (
    "coalesce(" + " AND ".join(f"{name} <> ''" for name in FEATURE_COLUMNS) + ", false)"
)

USABLE_CARS = f"(SELECT * FROM cars WHERE {IS_BAND} AND {IS_COMPLETE})"
REQUESTS = "(SELECT DISTINCT * FROM price_requests)"
LATEST_MODEL = (
    "(SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)

TRUE_BANDS = f"""(
    SELECT request_id, outcome_id, buying FROM request_outcomes
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY confirmed_at DESC, outcome_id DESC) = 1
        AND {IS_BAND}
)"""


def names(column: str, values: Sequence[str]) -> str:
    """Build a single-column subquery with one row per string in `values`."""
    return f"(SELECT unnest({list(values)}) AS {column})"


def unpivot_sql(relation: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots `columns` into `column_name` and `category`, keeping the original columns."""
    selects = (
        f"SELECT *, '{name}' AS column_name, {name} AS category FROM {relation}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def score_sql(joined_relation: str) -> str:
    """Build a subquery that scores rows joined to their models. Prediction columns are null unless `status` is 'ok'."""
    feature_value_sql = (
        "CASE f.name "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURE_COLUMNS)
        + " END"
    )
    return f"""(
        WITH encoded AS (
            SELECT *, list_transform(features, lambda f: list_position(f.levels, {feature_value_sql}) - 1) AS codes,
                list_transform(features, lambda f, i: codes[i] / if(f.deviation = 0, 'inf'::DOUBLE, f.deviation)) scaled
            FROM {joined_relation}
        ), checked AS (
            SELECT *, CASE WHEN NOT {IS_COMPLETE} THEN 'missing'
                           WHEN model_id IS NULL THEN 'no_model'
                           WHEN list_count(scaled) < len(scaled) THEN 'unseen'
                           ELSE 'ok' END AS status
            FROM encoded
        ), summed AS (
            SELECT *, CASE WHEN status = 'ok' THEN list_transform(intercepts, lambda b, k:
                b + list_sum(list_transform(features, lambda f, i: f.weights[k] * scaled[i]))
            ) END AS scores
            FROM checked
        ), raised AS (
            SELECT *, list_transform(scores, lambda s: exp(s - list_max(scores))) AS odds FROM summed
        )
        SELECT *,
            list_transform(odds, lambda o: o / list_sum(odds)) AS probabilities,
            labels[list_position(scores, list_max(scores))] AS predicted_band,
            1 / list_sum(odds) AS confidence
        FROM raised
    )"""


PREDICTIONS = score_sql(f"{REQUESTS}, {LATEST_MODEL}")
PRICED_PREDICTIONS = (
    f"(SELECT * FROM {PREDICTIONS} LEFT JOIN price_ranges ON band = predicted_band)"
)

PREDICTIONS_AS_OF = score_sql(f"""(
        SELECT * FROM {REQUESTS} LEFT JOIN saved_models ON saved_at <= received_at
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, model_id DESC) = 1
    )""")
