"""Predefined reports, each applying one operator with its production settings to a full table in `data_dir`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwright.llm.decontamination import find_contamination
from bandwright.llm.html_extraction import extract_main_text
from bandwright.llm.language_model import fit_language_model, tokenize_corpus
from bandwright.llm.line_dedup import deduplicate_lines
from bandwright.llm.packing import tokenize_and_chunk, pack_chunks
from bandwright.llm.sharding import assign_shards, shard_for_key
from bandwright.llm.simhash import near_duplicate_groups
from bandwright.llm.toxicity import ToxicityModel, fit_toxicity
from bandwright.llm.url_filter import apply_url_rules
from bandwright.llm.words import BATCH_BYTES
from bandwright.sources.tables import create_local_df, table_path

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
N_SHARDS = 24

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Each batch has several copies outside the JVM heap, so Spark's default uses hundreds of megabytes per core.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table after configuring the session's Arrow batch size for long texts."""
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold out of five. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, holding out the labels in fold 0."""
    return fit_toxicity(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~in_fold(0))
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `tokenize_and_chunk` and add a CRC-32 of each chunk's ids. `tokenizer_dir` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = tokenize_and_chunk(docs, path, END_ID)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read(spark, data_dir, "documents")
    scored = train_toxicity_model(docs, data_dir).score(docs)
    return scored.select("doc_id", in_fold(0).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 13-grams and a digest of the matched item ids."""
    report = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Pages that match no rule are allowed."""
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES]
    rules = create_local_df(spark, records, "verdict string, host string, path string")
    return apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token chunk's sequence id and offset after packing into sequences of at most 2,048 tokens."""
    return pack_chunks(
        build_token_chunks(read(spark, data_dir, "documents")).drop("ids")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    cleaned = deduplicate_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "text", "bigint(n_lines)", "bigint(size(removed_lines)) AS n_removed"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after resharding to 25."""
    doc_sizes = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(ifnull(text, '')) + 8L AS size",
        "crc32(ifnull(text, '')) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(doc_sizes, N_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", N_SHARDS + 1)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under count-based and hidden Markov models trained without fold 1."""
    blocks = tokenize_corpus(
        read(spark, data_dir, "documents"), is_training=~in_fold(1)
    )
    model = fit_language_model(blocks)
    return model.score(blocks).selectExpr(
        "id AS doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        f"{model.counts.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )
