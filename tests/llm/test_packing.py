import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bandwright.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_patterns,
)
from bandwright.llm.queries import TOKENIZER_FILE
from bandwright.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    sorted_rows,
    edge_case_documents,
    make_text,
    table,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aJIÉßÿΣ7.,!?'=× \n\x0b\x1c\x00\x85漢🙂",
    "\u030c",
    "\u0338",
    "'s",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
DOCS = [
    *((doc_id, make_text(doc_id % 40, doc_id)) for doc_id in range(200)),
    *edge_case_documents(),
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer_ids(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_patterns_match_worst_fit_decreasing_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 24:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = plan_patterns(histogram, 24)
    assert sorted(
        pattern.n_tokens for pattern in patterns for _ in range(pattern.n_packs)
    ) == sorted(pack_sizes)
    assert (
        Counter(
            length
            for _, runs, n in patterns
            for length, count in runs
            for _ in range(n * count)
        )
        == histogram
    )


def test_packing_plan_stays_small_for_large_corpus():
    assert (
        len(plan_patterns({length: 10**12 // length for length in range(1, 257)}, 256))
        <= 3 * 256
    )


def test_documents_round_trip_through_packed_sequences(spark):
    chunks = tokenize_and_chunk(
        with_clashing_columns(table(spark, DOCS)),
        tokenizer_path(),
        end_id=1,
        max_tokens=64,
    )
    packed = pack_chunks(with_clashing_columns(chunks), max_tokens=64)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, pad_id=7, max_tokens=64).collect()
    }
    ids_by_sequence = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        ids_by_sequence[sequence_id][row.n_tokens :] == [7] * (64 - row.n_tokens)
        for sequence_id, row in sequences.items()
    )
    assert sum(row.n_tokens for row in sequences.values()) > 0.99 * 64 * len(sequences)

    actual, end_offsets = [], defaultdict(int)
    for chunk in packed.orderBy("offset").collect():
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
        stored_ids = ids_by_sequence[chunk.sequence_id][chunk.offset :][: chunk.length]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, stored_ids))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded_docs = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in DOCS
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 64)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_packing_is_independent_of_partitioning(spark):
    rows = [(doc_id, 5 if doc_id % 3 else doc_id % 16 + 1) for doc_id in range(600)]
    single_partition, multi_partition = (
        pack_chunks(table(spark, rows, "doc_id long, length long", n), 16)
        for n in (1, 7)
    )
    assert sorted_rows(single_partition) == sorted_rows(multi_partition)


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(table(spark, []), tokenizer_path(), end_id=1)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_patterns({9: 1}, 8)
