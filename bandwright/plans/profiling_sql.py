"""DuckDB SQL reference queries for the exact results of `plans.profiling`."""

from bandwright.cars import CSV_COLUMNS, FEATURE_COLUMNS
from bandwright.plans.inputs_sql import (
    FEATURE_LIST,
    IS_BAND,
    USABLE_CARS,
    names,
    unpivot_sql,
)

_PROFILED_COLUMNS = (*CSV_COLUMNS, "trim_code")
_ASSOCIATION_COLUMNS = (*FEATURE_COLUMNS, "person", "trim_code")

COLUMN_PROFILE = f"""
SELECT column_name,
    coalesce(sum(n) FILTER (category IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (category = ''), 0)::BIGINT AS n_empty,
    count(category) AS n_categories,
    count(category) FILTER (n = 1) AS n_singletons,
    max(length(category))::INT AS max_length
FROM {names("column_name", _PROFILED_COLUMNS)}
LEFT JOIN (
    SELECT column_name, category, count(*) AS n FROM {unpivot_sql("cars", _PROFILED_COLUMNS)} GROUP BY ALL
) USING (column_name)
GROUP BY column_name
"""

ACCURACY_FLOOR_AND_CEILING = f"""
WITH cells AS (SELECT {FEATURE_LIST}, buying, count(*) AS n FROM {USABLE_CARS} GROUP BY ALL),
profiles AS (SELECT sum(n) AS n, max(n) AS top, count(*) AS n_bands FROM cells GROUP BY {FEATURE_LIST}),
majority AS (SELECT buying, sum(n) AS n FROM cells GROUP BY buying ORDER BY n DESC, buying LIMIT 1)
SELECT coalesce(sum(n), 0)::BIGINT AS n_cars,
    count(*) AS n_profiles,
    count(*) FILTER (n_bands > 1) AS n_mixed_profiles,
    (SELECT buying FROM majority) AS majority_band,
    (SELECT n FROM majority) / sum(n) AS floor_accuracy,
    sum(top) / sum(n) AS ceiling_accuracy
FROM profiles
"""

FEATURE_LABEL_ASSOCIATION = f"""
WITH pairs AS (
    SELECT column_name, category, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY column_name) AS n_all,
        sum(count(*)) OVER (PARTITION BY column_name, category) AS n_value,
        sum(count(*)) OVER (PARTITION BY column_name, buying) AS n_band
    FROM {unpivot_sql("cars", _ASSOCIATION_COLUMNS)} WHERE {IS_BAND} AND category <> ''
    GROUP BY column_name, category, buying
)
SELECT column_name,
    coalesce(sum(n), 0)::BIGINT AS n_cars,
    count(DISTINCT category) AS n_categories,
    sum(n / n_all * ln(n * n_all / (n_value * n_band))) AS mutual_information
FROM {names("column_name", _ASSOCIATION_COLUMNS)} LEFT JOIN pairs USING (column_name)
GROUP BY column_name
"""
