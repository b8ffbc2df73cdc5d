import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from bandwright.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from bandwright.llm.trie import Tries
from bandwright.operators.lookups import MaterializedTable
from tests.llm import corpora
from tests.llm.corpora import (
    sorted_rows,
    connected_components,
    null_first,
    edge_case_documents,
    make_text,
    table,
    with_clashing_columns,
)

DOCS = [
    *(
        (doc_id, f"{make_text(400, doc_id % 3)} {make_text(doc_id // 2, 50)}")
        for doc_id in range(60)
    ),
    *((doc_id, "One two\tTHREE") for doc_id in range(100, 140)),
    (140, "one two three four five"),
    *edge_case_documents(),
]


def fingerprint(text):
    words = corpora.split_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in DOCS]
    groups = connected_components(
        list({value for _, value in fingerprints}), within_hamming_distance(4)
    )
    assert any(
        not within_hamming_distance(4)(a, b)
        for a, group in groups.items()
        for b in group
    ), "no group needs a chain of links"
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in fingerprints
                    if other_value in groups[value]
                ),
                key=null_first,
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize(
    "limits", [{}, corpora.NO_BROADCAST_CONF], ids=["usual", "without broadcasts"]
)
def test_groups_match_brute_force(spark, configured, expected, limits):
    with configured(limits):
        groups = near_duplicate_groups(
            with_clashing_columns(table(spark, DOCS))
        ).collect()
    assert sorted_rows(
        (doc_id, value % 2**64, component) for doc_id, value, component in groups
    ) == sorted_rows(expected)


def test_keeps_exactly_one_row_per_group(spark, expected):
    docs = with_clashing_columns(table(spark, DOCS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated.select("doc_id")) == sorted_rows(
        (doc_id,) for doc_id, _, component in set(expected) if doc_id == component
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.integers(0, 255), min_size=1, max_size=25), min_size=1, max_size=4
    ),
    st.integers(0, 6),
)
def test_trie_traversal_finds_connected_components_per_group(groups, max_distance):
    groups = [
        sorted(value << 56 | value % 7 << 20 for value in group) for group in groups
    ]
    values = np.array(sum(groups, []), np.uint64)
    labels = Tries(values, np.cumsum([0, *map(len, groups)])[:-1]).link(max_distance)
    expected_components = [
        connected_components(group, within_hamming_distance(max_distance))
        for group in groups
    ]
    assert values[labels].tolist() == [
        min(members) for group in expected_components for members in group.values()
    ]


def test_tiling_skewed_root_preserves_connectivity(spark, configured):
    rng = random.Random(3)
    values = list(
        {sum(1 << bit for bit in rng.sample(range(40), 5)) - 2**63 for _ in range(400)}
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        fingerprints = MaterializedTable(
            table(spark, [(value,) for value in values], "fingerprint long")
        )
        edges = {
            frozenset(edge)
            for edge in find_hamming_edges(fingerprints, 4, tile_size=20).collect()
        }
    assert connected_components(
        values, lambda a, b: {a, b} in edges
    ) == connected_components(values, within_hamming_distance(4))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
