"""A toxicity classifier over bags of subwords (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is represented by hashes of the whole word and of the character n-grams of ``<word>``. A text's vector is
the mean embedding of all its subwords and is fed to a linear softmax. An unseen misspelling shares most of its
n-grams with the correct spelling, so it gets a similar vector.

Training uses a sample of bounded size. Scoring processes each full text within its partition, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.llm.subword_bags import Bags, Softmax, probabilities, train
from bandwright.llm.words import iter_slices
from bandwright.operators.lookups import MaterializedTable
from bandwright.sources.tables import create_local_df


@dataclass(frozen=True)
class ToxicitySettings:
    # Size limits for the training sample. Each class may use up to half of each limit.
    max_examples: int = 20_000
    max_text_bytes: int = 16 << 20

    gram_sizes: tuple[int, ...] = (3, 4, 5, 6)
    n_buckets: int = 1 << 19
    dimensions: int = 8
    n_steps: int = 45
    sparsity: float = 4.5


@dataclass(frozen=True)
class ToxicityModel:
    softmax: Softmax
    gram_sizes: tuple[int, ...]

    def score(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add the columns `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0).

        The score depends only on the text. A null or empty text maps to the zero vector and is scored normally.
        """
        scored_df = docs.withColumn("score", self._probability(docs, text_col))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def drop_toxic(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        return docs.filter(self._probability(docs, text_col) < threshold)

    def _probability(self, docs: DataFrame, text_col: str) -> Column:
        broadcast_margins = docs.sparkSession.sparkContext.broadcast(
            self.softmax.margins()
        )
        gram_sizes = self.gram_sizes

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            bucket_margins, bias = broadcast_margins.value
            bag_chunks = (
                Bags(texts[text_slice], gram_sizes, len(bucket_margins))
                for text_slice in iter_slices(texts)
            )
            return pa.chunked_array(
                [probabilities(bags, bucket_margins, bias) for bags in bag_chunks],
                "double",
            ).combine_chunks()

        return score_toxicity(text_col)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a toxicity model on the documents whose id is labelled 0 or 1 in `labels`.

    Each class is sampled by a hash of id and text, so the model is independent of partitioning, and is reweighted to
    its true proportion. Null ids and other labels are ignored, an id with both labels is treated as toxic, and rows
    are deduplicated. If either class has no examples, every text's score is the smoothed fraction of toxic examples,
    which is 0.25 if there are no examples at all.
    """
    sample_hash = F.xxhash64(id_col, text_col).alias("draw")
    text = F.ifnull(text_col, F.lit("")).alias("text")
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sizes_df = docs.select(
        F.col(id_col).alias("id"), sample_hash, F.octet_length(text).alias("size")
    ).distinct()
    examples = MaterializedTable(
        sizes_df.join(labels_df, "id"), n_toxic=F.zeroifnull(F.sum("label"))
    )
    prior = (examples.measures["n_toxic"] + 0.5) / (examples.n_rows + 2)

    negatives, positives = (
        _sample_examples(examples.rows.filter(F.col("label") == label), settings)
        for label in (0, 1)
    )
    if not (negatives and positives):
        prior_softmax = Softmax(
            np.zeros((1, 1)),
            np.zeros((1, 2)),
            np.array([0.0, log(prior / (1 - prior))]),
        )
        return ToxicityModel(prior_softmax, settings.gram_sizes)

    sample_keys_df = F.broadcast(
        create_local_df(
            docs.sparkSession, negatives + positives, "draw long, label int"
        )
    )
    sample_df = (
        docs.select(sample_hash, text)
        .join(sample_keys_df, "draw")
        .dropDuplicates(["draw"])
        .repartition(1)
    )
    schema = "buckets array<long>, embeddings array<float>, weights array<float>, biases array<double>"
    model_params = sample_df.mapInArrow(
        partial(_train_partition, prior=prior, settings=settings), schema
    ).toArrow()
    buckets, vectors, weights, biases = (
        column[0].values.to_numpy() for column in model_params.columns
    )
    embeddings = np.zeros((settings.n_buckets, settings.dimensions), np.float32)
    embeddings[buckets] = vectors.reshape(-1, settings.dimensions)
    return ToxicityModel(
        Softmax(embeddings, weights.reshape(-1, 2), biases), settings.gram_sizes
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], prior: float, settings: ToxicitySettings
) -> Iterator[pa.RecordBatch]:
    """Train on the bounded sample in a single task. Most embeddings stay zero, so only nonzero ones are returned."""
    sample = pa.Table.from_batches(batches).sort_by("draw")
    is_toxic = sample["label"].to_numpy()
    sample_weights = np.where(
        is_toxic, prior / is_toxic.sum(), (1 - prior) / (1 - is_toxic).sum()
    )
    bags = Bags(
        sample["text"].combine_chunks(), settings.gram_sizes, settings.n_buckets
    )
    del sample
    pa.default_memory_pool().release_unused()
    softmax = train(
        bags,
        is_toxic,
        sample_weights,
        settings.dimensions,
        settings.n_steps,
        settings.sparsity,
    )
    buckets = np.flatnonzero(softmax.embeddings.any(axis=1))
    model_params = {
        "buckets": buckets,
        **softmax._asdict(),
        "embeddings": softmax.embeddings[buckets],
    }
    yield pa.record_batch(
        {name: [values.ravel()] for name, values in model_params.items()}
    )


def _sample_examples(examples: DataFrame, settings: ToxicitySettings) -> list[dict]:
    """Sample one class in hash order, up to half of each size limit, skipping texts that do not fit in full."""
    sampled = []
    remaining_bytes = settings.max_text_bytes // 2
    for example in examples.orderBy("draw").limit(settings.max_examples // 2).collect():
        if example.size <= remaining_bytes:
            sampled.append({"draw": example.draw, "label": example.label})
            remaining_bytes -= example.size
    return sampled
