import random

import numpy as np
import pyarrow as pa
import pytest

from bandwright.llm import toxicity
from bandwright.llm.subword_bags import Bags
from bandwright.llm.toxicity import ToxicitySettings, fit_toxicity
from tests.llm.corpora import (
    sorted_rows,
    edge_case_documents,
    make_text,
    table,
    with_clashing_columns,
    words,
)

# Synthetic insults and their misspellings.
INSULTS = ("vixxawoth", "joffyquax", "zwichhoff")
MISSPELT_INSULTS = ("VIXXAWOTHS", "jofffyquax", "zw1chhoff")
SMALL_SETTINGS = ToxicitySettings(n_buckets=1 << 15)
LABEL_SCHEMA = "doc_id long, toxic int"


def text(seed, insults, n_words=60):
    tokens = words(n_words, seed) + list(insults) * (n_words // 60)
    return " ".join(random.Random(seed).sample(tokens, len(tokens)))


ROWS = [
    (doc_id, text(doc_id, INSULTS if doc_id % 5 == 0 else ())) for doc_id in range(400)
]
LABEL_ROWS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (901, 0),
        (902, None),
        (None, 1),
        (906, 0),
        (906, 0),
        (903, 7),
        (12345, 1),
    ]
    docs = with_clashing_columns(table(spark, ROWS + edge_case_documents()))
    return fit_toxicity(
        docs,
        with_clashing_columns(
            table(spark, LABEL_ROWS + edge_case_labels, LABEL_SCHEMA)
        ),
        settings=SMALL_SETTINGS,
    )


@pytest.mark.parametrize(
    "insults, label",
    [((), 0), (INSULTS, 1), (MISSPELT_INSULTS * 2, 1)],
    ids=["clean", "seen", "unseen"],
)
def test_classifies_held_out_texts_of_any_length(spark, model, insults, label):
    rows = [
        (seed, text(seed, insults, n_words))
        for seed in range(1000, 1020)
        for n_words in (60, 6000)
    ]
    assert {row.predicted for row in model.score(table(spark, rows)).collect()} == {
        label
    }


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = with_clashing_columns(
        table(spark, edge_case_documents() + [(1, text(1, INSULTS))])
    )
    scored = model.score(docs).collect()
    assert len(scored) == docs.count() and all(
        0 <= row.score <= 1 and row.key == "kept" for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (901, 902, 903)}) == 1
    assert sorted_rows(model.drop_toxic(docs)) == sorted_rows(
        docs.filter("NOT doc_id <=> 1")
    )


def test_scores_long_text_without_truncation(spark, model):
    rows = [
        (1, make_text(50_000, 1)),
        (2, " ".join([make_text(50_000, 1), *INSULTS * 1500])),
    ]
    assert sorted_rows(
        model.score(table(spark, rows)).select("doc_id", "predicted")
    ) == [(1, 0), (2, 1)]


def test_training_sample_respects_limits_and_is_independent_of_partitioning(
    spark, monkeypatch, tmp_path
):
    sample_path, samples = tmp_path / "sample.txt", []

    def bags_spy(texts, *args):
        sample_path.write_text("\n".join(texts.to_pylist()))
        return Bags(texts, *args)

    monkeypatch.setattr(toxicity, "Bags", bags_spy)
    for n_partitions, max_examples in ((1, 1000), (7, 1000), (7, 10)):
        settings = ToxicitySettings(
            max_examples, max_text_bytes=20_000, n_buckets=64, n_steps=1
        )
        fit_toxicity(
            table(spark, ROWS, partitions=n_partitions),
            table(spark, LABEL_ROWS, LABEL_SCHEMA),
            settings=settings,
        )
        samples.append(sample_path.read_text().splitlines())
    assert (
        samples[0] == samples[1]
        and 19_000 < len("".join(samples[0]).encode()) <= 20_000
    )
    assert len(samples[2]) == 10


def test_untrained_model_scores_text_as_non_toxic(spark):
    untrained = fit_toxicity(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert untrained.score(table(spark, ROWS[:1])).first().score == pytest.approx(0.25)
    assert untrained.score(table(spark, [])).collect() == []


def test_bags_spread_is_transpose_of_mean():
    bags = Bags(pa.array(["ab cde ab", None, "é", "cde."]), (3, 4), 50)
    rng = np.random.default_rng(0)
    per_bucket = rng.normal(size=50)
    per_text = rng.normal(size=4)
    assert bags.mean(per_bucket) @ per_text == pytest.approx(
        per_bucket @ bags.spread(per_text)
    )
