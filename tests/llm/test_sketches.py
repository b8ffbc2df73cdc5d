import re

import pytest
import xxhash

from bandwright.llm.sketches import ScaledSketch, fingerprint_documents, sketch_to_hex
from tests.llm.corpora import (
    sorted_rows,
    edge_case_documents,
    make_text,
    table,
    with_clashing_columns,
    words,
)

SKETCH = ScaledSketch()


def brute_force_sketch(text):
    word_hashes = [
        xxhash.xxh64_intdigest(word, 42)
        for word in (text or "").lower().encode().split()
    ]
    shingle_hashes = set()
    for i in range(max(len(word_hashes) - 4, bool(word_hashes))):
        value = 42
        for word_hash in word_hashes[i : i + 5]:
            value = xxhash.xxh64_intdigest(word_hash.to_bytes(8, "little"), value)
        shingle_hashes.add(value % 2**63)
    return (
        sorted(value for value in shingle_hashes if value < 2**60)
        or sorted(shingle_hashes)[:1]
    )


def compare_sketches(spark, left, right, *operations):
    pair = table(spark, [(left, right)], "left string, right string")
    sketches = pair.select(
        SKETCH.of("left").alias("left"), SKETCH.of("right").alias("right")
    )
    return tuple(
        sketches.select(
            *(operation("left", "right") for operation in operations)
        ).first()
    )


def test_sketch_contains_all_hashes_below_threshold(spark, executed_plans):
    rows = [
        *((n_words, make_text(n_words, n_words)) for n_words in range(40)),
        *edge_case_documents(),
    ]
    sketches = fingerprint_documents(with_clashing_columns(table(spark, rows)))
    expected = [
        (doc_id, "".join(f"{value:016x}" for value in brute_force_sketch(text)))
        for doc_id, text in rows
    ]
    assert sorted_rows(
        sketches.select("doc_id", sketch_to_hex("sketch"))
    ) == sorted_rows(expected)
    assert not re.search("Python|Pandas|InArrow", executed_plans())


def test_containment_detects_passage_in_much_longer_text(spark):
    tokens = words(60_000, 1)
    fully_contained = " ".join(tokens[-900:])
    half_contained = " ".join(tokens[:900] + words(900, 2))
    assert compare_sketches(
        spark, fully_contained, " ".join(tokens), SKETCH.containment, SKETCH.resemblance
    ) == pytest.approx((1, 900 / 60_000), abs=0.005)
    assert compare_sketches(
        spark, half_contained, " ".join(tokens), SKETCH.containment
    ) == pytest.approx((0.5,), abs=0.1)
    assert compare_sketches(
        spark, " ".join(tokens), "", lambda left, _: SKETCH.n_shingles(left)
    )[0] == pytest.approx(60_000, 0.05)


@pytest.mark.parametrize(
    "left, right",
    [
        (make_text(300, 1), make_text(500, 1)),
        (make_text(300, 1), "b"),
        ("b", "c"),
        (None, ""),
    ],
)
def test_merged_sketch_matches_sketch_of_union(spark, left, right):
    union = sorted({*brute_force_sketch(left), *brute_force_sketch(right)})
    assert compare_sketches(spark, left, right, SKETCH.merge) == (
        [value for value in union if value < 2**60] or union[:1],
    )


def test_handles_short_and_empty_texts(spark):
    assert compare_sketches(
        spark, None, " ", SKETCH.resemblance, SKETCH.containment
    ) == (1.0, None)
    assert compare_sketches(spark, "one two", "ONE\ntwo", SKETCH.resemblance) == (1.0,)
    assert compare_sketches(spark, "one two", "two one", SKETCH.resemblance) == (0.0,)
    assert fingerprint_documents(table(spark, [])).collect() == []
