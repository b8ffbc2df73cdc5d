import random
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bandwright.llm import word_counts
from bandwright.llm.hmm import Hmm, Lattice, normalise_rows
from bandwright.llm.language_model import (
    HmmSettings,
    fit_language_model,
    tokenize_corpus,
)
from tests.llm.corpora import (
    sorted_rows,
    edge_case_documents,
    split_on_whitespace,
    table,
    with_clashing_columns,
    words,
)

SETTINGS = HmmSettings(
    n_states=4, n_iterations=5, n_word_symbols=76, n_shared_symbols=16
)

# Two synthetic languages with a 40-word vocabulary each.
DOCS = [
    (doc_id, " ".join(random.Random(doc_id).choices(words(40, doc_id % 2), k=300)))
    for doc_id in range(150)
]
DOCS += edge_case_documents()


def is_training(doc_id):
    return doc_id is not None and doc_id % 5 != 0


def fit_sample_model(spark, partitions):
    blocks = tokenize_corpus(
        with_clashing_columns(table(spark, DOCS, partitions=partitions)),
        F.col("doc_id") % 5 != 0,
    )
    return blocks, fit_language_model(blocks, SETTINGS)


@pytest.fixture(scope="module")
def corpus(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_counts, "_SHARD_ENTRIES", 500)
        yield fit_sample_model(spark, partitions=3)


@pytest.mark.parametrize("segment_tokens", [1, 2, 3, 100])
def test_forward_backward_matches_sum_over_all_paths(segment_tokens):
    rng = np.random.default_rng(0)
    model = Hmm(*(normalise_rows(rng.random(shape)) for shape in (3, (3, 3), (3, 4))))
    sequences = [rng.integers(4, size=length) for length in (1, 7, 4, 2, 6)]
    likelihoods = []
    counts = Hmm(*map(np.zeros_like, model))
    for sequence in sequences:
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        path_probs = model.start[paths[:, 0]] * model.transition[
            paths[:, :-1], paths[:, 1:]
        ].prod(1)
        path_probs *= model.emission[paths, sequence].prod(1)
        likelihoods.append(path_probs.sum())
        np.add.at(counts.start, paths[:, 0], normalise_rows(path_probs))
        np.add.at(
            counts.transition,
            (paths[:, :-1], paths[:, 1:]),
            normalise_rows(path_probs)[:, None],
        )
        np.add.at(
            counts.emission, (paths, sequence), normalise_rows(path_probs)[:, None]
        )

    lattice = Lattice(
        model,
        np.concatenate(sequences),
        np.array([len(sequence) for sequence in sequences]),
        segment_tokens,
    )
    np.testing.assert_allclose(lattice.log10_likelihoods(), np.log10(likelihoods))
    for actual, expected in zip(lattice.expected_counts(), counts):
        np.testing.assert_allclose(actual, expected)


def test_scores_match_reference_unigram_model_and_forward_pass(corpus):
    blocks, model = corpus
    counts = Counter(
        token
        for doc_id, text in DOCS
        if is_training(doc_id)
        for token in [*split_on_whitespace(text), ""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    symbols = dict(
        zip(
            counts, model.alphabet.symbols(pa.array([word.encode() for word in counts]))
        )
    )
    assert (model.counts.n_tokens, model.counts.n_words) == (
        counts.total(),
        len(counts),
    )

    def get_emission_probs(word):
        symbol = symbols.get(word, model.alphabet.unknown)
        return (
            model.hmm.emission[:, symbol]
            * (counts[word] + 0.5)
            / smoothed_total
            / model.unigram[symbol]
        )

    np.testing.assert_allclose(sum(map(get_emission_probs, [*counts, "never seen"])), 1)
    expected = []
    for doc_id, text in DOCS:
        tokens, state_probs, score = (
            [*split_on_whitespace(text), ""],
            model.hmm.start,
            0,
        )
        for token in tokens:
            alpha = state_probs * get_emission_probs(token)
            state_probs = normalise_rows(alpha) @ model.hmm.transition
            score = score + log10(alpha.sum())
        base_score = sum(
            log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (doc_id, is_training(doc_id), len(tokens), n_known, base_score, score)
        )
    assert sorted_rows(model.score(blocks)) == [
        pytest.approx(row, abs=1e-6) for row in sorted_rows(expected)
    ]


def test_hmm_learns_context_beyond_unigram_baseline(spark, corpus):
    blocks, model = corpus
    held_out = (
        model.score(blocks).filter("NOT is_training AND id BETWEEN 0 AND 150").collect()
    )
    assert all(row.score - row.base_score > 0.25 * row.n_tokens for row in held_out)
    ordered_tokens = DOCS[0][1].split() + DOCS[5][1].split()
    new_docs = table(
        spark,
        [
            (1, " ".join(ordered_tokens)),
            (2, " ".join(random.Random(0).sample(ordered_tokens, len(ordered_tokens)))),
        ],
    )
    ordered, shuffled = model.score(tokenize_corpus(new_docs)).orderBy("id").collect()
    assert (
        ordered.base_score == pytest.approx(shuffled.base_score)
        and ordered.score > shuffled.score + 100
    )


def test_model_is_independent_of_partitioning(spark, corpus):
    for actual, expected in zip(
        fit_sample_model(spark, partitions=1)[1].hmm, corpus[1].hmm
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-3, atol=1e-7)


def test_empty_corpus_yields_empty_vocabulary(spark):
    empty_corpus = tokenize_corpus(table(spark, []))
    model = fit_language_model(empty_corpus, HmmSettings(n_iterations=1))
    assert model.score(empty_corpus).collect() == []
    scored = model.score(tokenize_corpus(table(spark, [(1, "a b")]), False))
    assert sorted_rows(scored) == [pytest.approx((1, False, 3, 0, 0, 0))]
