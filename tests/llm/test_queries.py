"""Tests for the built-in report queries, run against the generated tables."""

import re
from collections import Counter
from html import unescape
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from bandwright.llm import queries, queries_sql
from tests.llm.corpora import sorted_rows, split_on_whitespace
from tests.llm.test_packing import tokenizer_path
from tests.llm.test_simhash import fingerprint
from tests.support import collect_by_key, read_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.fixture(scope="module")
def texts(small_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}


def fold(doc_id):
    return crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.url_verdicts]
)
def test_report_matches_reference_sql_after_executor_loss(spark, small_dir, query):
    report = query(spark, small_dir)
    report.collect()
    simulate_executor_loss(spark)
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "pages"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{small_dir}/{table_name}.parquet'"
            )
        expected = conn.sql(getattr(queries_sql, query.__name__.upper()))
        assert report.columns == expected.columns and sorted_rows(
            report
        ) == sorted_rows(expected.fetchall())


def test_detects_toxicity_in_held_out_documents(spark, small_dir):
    data_dir = f"{small_dir}/../sf0.1"
    scores = collect_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert all(row.held_out == (fold(doc_id) == 0) for doc_id, row in scores.items())
    held_out = [
        row for row in read_rows(data_dir, "labels") if fold(row["doc_id"]) == 0
    ]
    confusion_matrix = Counter(
        (row["toxic"], scores[row["doc_id"]].predicted) for row in held_out
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_simhashes_are_formatted_as_16_hex_digits(spark, small_dir, texts):
    actual = dict(
        queries.simhash_groups(spark, small_dir)
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert actual == {
        doc_id: f"{fingerprint(text):016x}" for doc_id, text in texts.items()
    }


def test_chunk_checksums_match_token_ids(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_counts = Counter()
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for doc_id, text in texts.items()
    }
    for chunk in queries.packed_pieces(spark, small_dir).collect():
        assert chunk.ids_crc32 == crc32(
            np.array(ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )
        assert chunk.offset + chunk.length <= 2048
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_shard_metadata_matches_text_and_rows_move_only_to_new_shard(
    spark, small_dir, texts
):
    shards = collect_by_key(queries.document_shards(spark, small_dir), "doc_id")
    for doc_id, text in texts.items():
        assert shards[doc_id][1:4] == (
            len(text.encode()) + 8,
            crc32(text.encode()),
            "key",
        )
        assert shards[doc_id].shard in range(24) and shards[doc_id].grown_shard in (
            shards[doc_id].shard,
            24,
        )


def test_page_text_matches_article_content(spark, small_dir):
    extracted = collect_by_key(queries.page_texts(spark, small_dir), "page_id")
    for page in read_rows(small_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        assert extracted[page["page_id"]][1:] == (page["url"], text, len(text))


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, small_dir, texts
):
    scores = queries.language_model_scores(spark, small_dir).collect()
    token_counts = {
        doc_id: len(split_on_whitespace(text)) + 1 for doc_id, text in texts.items()
    }
    n_train_tokens = sum(
        count for doc_id, count in token_counts.items() if fold(doc_id) != 1
    )
    expected = [
        (doc_id, fold(doc_id) == 1, count, n_train_tokens)
        for doc_id, count in token_counts.items()
    ]
    assert sorted_rows(
        (row.doc_id, row.held_out, row.n_tokens, row.train_tokens) for row in scores
    ) == sorted_rows(expected)
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
