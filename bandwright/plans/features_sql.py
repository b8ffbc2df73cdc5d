"""DuckDB SQL reference queries for the exact results of `plans.features`."""

from bandwright.cars import CSV_COLUMNS, FEATURE_COLUMNS, PRICE_TASK
from bandwright.plans.inputs_sql import REQUESTS, USABLE_CARS, unpivot_sql


def _codes(relation: str, column: str) -> str:
    return f"""(
        SELECT {column}, (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::DOUBLE AS {column}_indexer
        FROM {relation} WHERE {column} IS NOT NULL GROUP BY {column}
    )"""


def _render_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("@", name) for name in FEATURE_COLUMNS)


_ENCODED_CARS = USABLE_CARS + "".join(
    f" JOIN {_codes(USABLE_CARS, name)} USING ({name})" for name in PRICE_TASK.columns
)

INDEX_VOCAB = f"""
SELECT column_name, category, count(*) AS n_cars,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS code
FROM {unpivot_sql("cars", CSV_COLUMNS)} WHERE category IS NOT NULL GROUP BY column_name, category
"""

INDEX_FEATURES = (
    f"SELECT car_id, {_render_per_feature('@_indexer')} FROM {_ENCODED_CARS}"
)

INDEX_LABEL = f"""
SELECT car_id, buying_indexer AS label, buying AS decoded_label
FROM cars JOIN {_codes("cars", "buying")} USING (buying)
"""

INDEX_TRIM_CODES = f"""
SELECT car_id, trim_code, trim_code_indexer::BIGINT AS trim_index
FROM cars LEFT JOIN {_codes("cars", "trim_code")} USING (trim_code)
"""

ASSEMBLE_FEATURES = f"""
SELECT car_id, buying_indexer AS label, [{_render_per_feature("@_indexer")}] AS vec_features FROM {_ENCODED_CARS}
"""

SCALER_MOMENTS = f"WITH coded AS (SELECT * FROM {_ENCODED_CARS})" + _render_per_feature(
    """
    SELECT '@' AS feature, count(*) AS n_cars, avg(@_indexer) AS mean_code,
        if(count(*) = 1, 0, stddev_samp(@_indexer)) AS deviation
    FROM coded
    """,
    "UNION ALL",
)

SCALE_FEATURES = f"""
SELECT car_id, {_render_per_feature("coalesce(@_indexer / nullif(stddev_samp(@_indexer) OVER (), 0), 0) AS @_scaled")}
FROM {_ENCODED_CARS}
"""

ENCODE_REQUESTS = f"""
SELECT request_id,
    {_render_per_feature(f"coalesce(@_indexer, (SELECT count(DISTINCT @) FROM {USABLE_CARS})) AS @_indexer")},
    {_render_per_feature("(@_indexer IS NULL)::INT", " + ")} AS n_unknown
FROM {REQUESTS} {_render_per_feature(f"LEFT JOIN {_codes(USABLE_CARS, '@')} USING (@)", " ")}
"""

MERGE_VOCAB_COUNTS = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', listed_at)::DATE AS month_start FROM cars),
ranked AS (
    SELECT month_start, column_name AS feature, category, count(*) AS n_cars,
        row_number() OVER (PARTITION BY month_start, column_name ORDER BY count(*) DESC, category) - 1 AS code
    FROM {unpivot_sql("cars", FEATURE_COLUMNS)} JOIN months ON listed_at < month_start + INTERVAL 1 MONTH
    WHERE category IS NOT NULL GROUP BY month_start, column_name, category
)
SELECT *, lag(code) OVER (PARTITION BY feature, category ORDER BY month_start) AS previous_code FROM ranked
"""
