"""Test that all CSV jobs read the same lines, regardless of malformed input or file splits."""

from bandwright.plans import ingest, streams, training
from tests.support import sorted_rows, write_tables

VALID_LINE = "low,low,4,2,small,high,acc"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Deliberately malformed: a byte-order mark, lines of control characters, and lines with 300,000 extra fields.
LINES = [
    BOM + VALID_LINE,
    "\x0c",
    "\x1a",
    "\x00",
    " \t",
    VALID_LINE,
    VALID_LINE + "," * 300_000,
    VALID_LINE + ',"a,b"' * 300_000,
]


def test_csv_jobs_handle_malformed_lines_consistently(spark, tmp_path):
    lines = [
        {"line_id": line_id, "file_name": "a.csv", "line_text": text}
        for line_id, text in enumerate(LINES)
    ]
    data_dir = write_tables(tmp_path, car_lines=lines)
    buying_values = [row.buying for row in ingest.scan_csv(spark, data_dir).collect()]
    assert sorted(buying_values) == sorted(
        [BOM + "low", "\x0c", "\x1a", "\x00", *["low"] * 3]
    )
    assert sorted_rows(ingest.csv_file_audit(spark, data_dir)) == [
        ("a.csv", 8, 1, 3, 2, 3)
    ]
    assert (
        sorted_rows(ingest.scan_csv_malformed(spark, data_dir), "n_fields")
        == [(1,)] * 3 + [(300_007,)] * 2
    )
    assert streams.stream_csv_ingest(spark, data_dir).count() == 3


def test_training_is_independent_of_file_splits(spark, small_dir, configured):
    expected = training.train_price_model(spark, small_dir).collect()
    with configured({"spark.sql.files.maxPartitionBytes": 3000}):
        assert training.train_price_model(spark, small_dir).collect() == expected
