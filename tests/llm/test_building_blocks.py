import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandwright.llm.bloom import build_bloom_filter
from bandwright.llm.components import Components
from bandwright.llm.pigeonhole import block_masks
from bandwright.llm.words import (
    NON_ALPHANUMERIC,
    WHITE_SPACE,
    RangeHashes,
    iter_slices,
    split_words,
)
from tests.llm.corpora import ascii_lower, connected_components, table

TEXTS = st.lists(
    st.none() | st.text("aZ9 \t\n\x0b\x00\x1c.-éÉ🙂", max_size=20),
    min_size=1,
    max_size=6,
)


@pytest.mark.parametrize(
    "separators, pattern",
    [
        (WHITE_SPACE, r"[^\x20\x09-\x0D]+"),
        (NON_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "non-alphanumeric"],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_split_words_matches_regex_tokenization(separators, pattern, texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:], separators)
    expected = [re.findall(pattern, ascii_lower(text)) for text in texts]
    assert list(words.phrases(words.bounds[:-1], words.bounds[1:])) == [
        " ".join(doc).encode() for doc in expected
    ]
    vocabulary, codes = words.dictionary()
    assert vocabulary.take(codes).to_pylist() == [
        word.encode() for doc in expected for word in doc
    ]


@settings(deadline=None)
@given(texts=TEXTS, n_bytes=st.integers(1, 30))
def test_slices_cover_each_row_exactly_once(texts, n_bytes):
    assert [
        text
        for part in iter_slices(pa.array(texts, pa.string()), n_bytes)
        for text in texts[part]
    ] == texts


def test_range_hash_is_independent_of_offset():
    short, long = (
        RangeHashes(np.frombuffer(data, np.uint8)) for data in (b"abc", b"xxabcabd")
    )
    abc_hash, abd_hash = long.of(np.array([2, 5]), np.array([5, 8]))
    assert short.of(np.array([0]), np.array([3]))[0] == abc_hash != abd_hash


@given(st.integers(0, 5), st.integers(0, 10**11), st.data())
def test_at_least_one_block_mask_excludes_all_differing_bits(
    distance, n_fingerprints, data
):
    differing_bits = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=distance))
    )
    assert any(
        mask & differing_bits == 0 for mask in block_masks(distance, n_fingerprints, 64)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = build_bloom_filter(spark.range(1000), n_bits=16_000, n_probes=6)
    positives = bloom.passing(np.arange(50_000, dtype="uint64"))
    assert list(positives[:1000]) == list(range(1000)) and len(positives) < 1200


def test_connected_components_on_long_path_star_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = {
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (700, 700),
        (-5, 701),
        (701, -5),
    }
    nodes = [*range(200), *range(300, 600), 700, 701, 702, -5, 999]
    components = Components(
        table(spark, [*edges, *edges], "a long, b long"), len(edges)
    )
    labelled = components.label(
        table(spark, [(node,) for node in nodes], "node long"), "node", "root"
    )
    expected = connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert dict(labelled.collect()) == {
        node: min(component) for node, component in expected.items()
    }
