"""DuckDB SQL reference queries for `plans.ingest`."""

from bandwright.cars import CSV_COLUMNS
from bandwright.plans.inputs_sql import IS_BAND, IS_COMPLETE

_FIELDS = ", ".join(
    f"nullif(trim(fields[{i}], '\"'), '') AS {name}"
    for i, name in enumerate(CSV_COLUMNS, 1)
)

_LINES = f"""(
    SELECT file_name, line_text, trim(line_text, ' ' || chr(9)) = '' AS is_blank, len(fields) AS n_fields, {_FIELDS}
    FROM (SELECT *, regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1) AS fields FROM car_lines)
)"""

SCAN_CSV = (
    f"SELECT file_name, {', '.join(CSV_COLUMNS)} FROM {_LINES} WHERE NOT is_blank"
)

SCAN_CSV_MALFORMED = f"""
SELECT file_name, line_text, n_fields::INT AS n_fields, if(n_fields < 7, 'short', 'long') AS reason
FROM {_LINES} WHERE NOT is_blank AND n_fields <> 7
"""

CSV_FILE_AUDIT = f"""
SELECT file_name,
    count(*) AS n_lines,
    count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (NOT is_blank AND n_fields < 7) AS n_short,
    count(*) FILTER (n_fields > 7) AS n_long,
    count(*) FILTER ({IS_BAND} AND {IS_COMPLETE}) AS n_usable
FROM {_LINES} GROUP BY file_name
"""
