"""Test that each query with DuckDB reference SQL returns the same result as its reference."""

from datetime import datetime
from importlib import import_module

import pyarrow.parquet as pq
import pytest

from bandwright.limits import BROADCAST_BYTES, SORT_BYTES
from bandwright.sources.csv_files import write_csv_folder
from tests import samples
from tests.support import assert_matches_sql, write_tables

MODULES = (
    "ingest",
    "profiling",
    "features",
    "evaluation",
    "pricing",
    "monitoring",
    "streams",
)


def _queries_with_reference_sql():
    for module in MODULES:
        statements = vars(import_module(f"bandwright.plans.{module}_sql"))
        for name, query in vars(import_module(f"bandwright.plans.{module}")).items():
            if (
                getattr(query, "__module__", None) == f"bandwright.plans.{module}"
                and name.upper() in statements
            ):
                yield name, (query, statements[name.upper()])


REFERENCE_QUERIES = dict(_queries_with_reference_sql())
LATEST_MODEL_QUERIES = (
    "band_roc_auc",
    "confusion_matrix",
    "estimate_rejected_requests",
    "evaluate_metrics",
    "explain_predictions",
    "least_certain_per_dealer",
    "predict_price_range",
    "probability_calibration",
    "profile_price_table",
    "quote_band_sets",
    "rescore_band_changes",
    "score_class_probabilities",
)
SIZE_DEPENDENT_QUERIES = (
    "compare_saved_models",
    "encode_requests",
    "index_label",
    "index_trim_codes",
    "index_vocab",
    "merge_vocab_counts",
    "price_range_lookup",
    "replay_requests_as_of",
    "scale_features",
    "upsert_labelled_requests",
)


def assert_query_matches_reference(spark, name, data_dir):
    query, sql = REFERENCE_QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    model = samples.saved(1, datetime(2025, 1, 1), samples.ECHO_MODEL)
    return write_tables(tmp_path_factory.mktemp("no-rows"), saved_models=[model])


@pytest.fixture(scope="module", params=[0, 1], ids=["tied", "overconfident"])
def extreme_model_dir(request, spark, tmp_path_factory):
    tables = samples.edge_case_tables()
    tables["saved_models"] = [tables["saved_models"][request.param]]
    return write_tables(tmp_path_factory.mktemp("extreme"), **tables)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_on_generated_tables(spark, small_dir, name):
    assert_query_matches_reference(spark, name, small_dir)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_on_edge_cases(spark, odd_dir, name):
    assert_query_matches_reference(spark, name, odd_dir)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_on_empty_input(spark, no_rows_dir, name):
    assert_query_matches_reference(spark, name, no_rows_dir)


@pytest.mark.parametrize("name", LATEST_MODEL_QUERIES)
def test_matches_reference_with_single_extreme_model(spark, extreme_model_dir, name):
    assert_query_matches_reference(spark, name, extreme_model_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_reference_above_broadcast_and_sort_limits(
    spark, odd_dir, configured, name
):
    low_limit_conf = {
        BROADCAST_BYTES.key: 90,
        SORT_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(low_limit_conf):
        assert_query_matches_reference(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["scan_csv", "scan_csv_malformed", "stream_csv_ingest"]
)
def test_matches_reference_when_file_spans_multiple_partitions(
    spark, tmp_path, configured, name
):
    data_dir = write_tables(tmp_path, **samples.edge_case_tables())
    lines_path = f"{data_dir}/car_lines.parquet"
    pq.write_table(pq.read_table(lines_path), lines_path, row_group_size=50)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 4000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 500,
    }
    with configured(small_partition_conf):
        write_csv_folder(spark.read.parquet(lines_path), f"{tmp_path}/files")
        assert len(list(tmp_path.glob("files/file_name=a.csv/part-*"))) > 1
        assert_query_matches_reference(spark, name, data_dir)
