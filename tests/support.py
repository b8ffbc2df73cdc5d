"""Test helpers for writing small input tables and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from bandwright.sources.folders import SharedPath
from bandwright.sources.tables import SCHEMAS, arrow_schema, create_local_df


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[table])), path)


def write_tables(data_dir, **tables):
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_df(spark, table, rows):
    """Create a DataFrame from dictionaries, using the schema of the given input table."""
    return create_local_df(spark, rows, SCHEMAS[table])


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, data_dir):
    """Assert that columns, types and rows match the SQL result, ignoring row order (rtol=1e-9 for floats)."""
    actual, expected = result.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_list(f.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=1e-9,
                atol=1e-12,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def sorted_rows(result, *columns):
    return sorted(
        (tuple(row) for row in result.select(*(columns or "*")).collect()), key=repr
    )


def collect_by_key(result, key):
    """Collect rows into a dictionary indexed by the `key` column, asserting that keys are unique."""
    rows = result.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@contextmanager
def stop_before_commit(table=""):
    """Inject a failure between writing and committing a batch of `table`, and expect the block to raise it."""
    original_create = SharedPath.create_empty_file

    def fail_on_commit(marker):
        if f"{table}/_committed/" in str(marker):
            raise InterruptedError("stopped by the test")
        original_create(marker)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(SharedPath, "create_empty_file", fail_on_commit)
        yield


def physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()
