import math
import re

import pytest

from bandwright.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    NO_BROADCAST_CONF,
    ascii_lower,
    sorted_rows,
    edge_case_documents,
    make_text,
    table,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id long, text string"
LONG_ITEM_WORDS = words(40, 1)
ITEMS = [
    (1, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS[20:] + words(9, 2))),
    (2, "Short, item!"),
    (2, "Short, item!"),
    (3, "solo"),
    (4, "la " * 14),
    (5, None),
    (6, "..."),
    (None, make_text(6, 3)),
]
DOCS = [
    (
        1,
        f"{make_text(50, 11)} {', '.join(LONG_ITEM_WORDS).replace('b', 'B')} {make_text(5, 12)}",
    ),
    (2, " ".join(LONG_ITEM_WORDS[:13])),
    (3, " ".join(LONG_ITEM_WORDS[:12])),
    (4, " ".join(LONG_ITEM_WORDS[12:20] + ["other"] + LONG_ITEM_WORDS[21:])),
    (5, " ".join(reversed(LONG_ITEM_WORDS))),
    (6, f"{make_text(38, 13)} short\nitem"),
    (7, f"{make_text(39, 14)} short item"),
    (8, "item solo short"),
    (9, "la " * 40),
    (10, make_text(6, 3)),
    (11, f"{make_text(30_000, 15)} {' '.join(LONG_ITEM_WORDS[27:])}"),
    *(
        (doc_id, f"{' '.join(LONG_ITEM_WORDS[3:17])} {make_text(9, doc_id)}")
        for doc_id in range(100, 160)
    ),
    *edge_case_documents(),
]


def brute_force_contamination(doc_id, text, overlap):
    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    tokens = tokenize(text)
    hits = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in ITEMS if tokenize(item)
    ):
        size = min(overlap.window_words, len(item))
        n = min(overlap.shingle_words, size)
        doc_windows = [
            (pos, tokens[pos : pos + size]) for pos in range(len(tokens) - size + 1)
        ]
        for pos, doc_window in (
            entry
            for entry in doc_windows
            if sum(word in item for word in entry[1]) >= n
        ):
            for item_window in (
                item[start : start + size] for start in range(len(item) - size + 1)
            ):
                shingle_matches = [
                    item_window[i : i + n] == doc_window[i : i + n]
                    for i in range(size - n + 1)
                ]
                if sum(shingle_matches) >= math.ceil(
                    overlap.min_containment * len(shingle_matches)
                ):
                    hits.update(range(pos, pos + size))
                    matched_ids.add(item_id)
    spans = list(
        zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i + 1 for i in hits if i + 1 not in hits),
        )
    )
    return (
        doc_id,
        len(tokens),
        len(hits),
        sorted(matched_ids - {None}),
        spans,
        bool(hits) and 20 * len(hits) >= len(tokens),
    )


@pytest.mark.parametrize(
    "overlap, settings",
    [
        (OverlapSettings(), {}),
        (OverlapSettings(), NO_BROADCAST_CONF),
        (OverlapSettings(shingle_words=2, min_containment=0.75), {}),
    ],
    ids=["exact", "without broadcasts", "partial"],
)
def test_find_contamination_matches_brute_force(spark, configured, overlap, settings):
    docs = with_clashing_columns(table(spark, DOCS))
    items = with_clashing_columns(table(spark, ITEMS, ITEM_SCHEMA))
    with configured(settings):
        report = find_contamination(docs, items, overlap=overlap).collect()
    actual = [
        (*row[:4], list(map(tuple, row.spans)), row.contaminated) for row in report
    ]
    assert sorted_rows(actual) == sorted_rows(
        brute_force_contamination(*doc, overlap) for doc in DOCS
    )


def test_only_contaminated_documents_are_dropped(spark):
    rows = [
        *DOCS[:8],
        (2, "clean under a dirty id"),
        (None, "solo"),
        (None, None),
        DOCS[2],
    ]
    clean_docs = drop_contaminated(
        with_clashing_columns(table(spark, rows)), table(spark, ITEMS, ITEM_SCHEMA)
    )
    assert sorted_rows(clean_docs.select("doc_id", "text")) == sorted_rows(
        row
        for row in rows
        if not brute_force_contamination(*row, OverlapSettings())[-1]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(table(spark, []), table(spark, ITEMS, ITEM_SCHEMA)).collect()
        == []
    )
    assert sorted_rows(
        find_contamination(table(spark, DOCS[1:2]), table(spark, [], ITEM_SCHEMA))
    ) == [(2, 13, 0, [], [], False)]
