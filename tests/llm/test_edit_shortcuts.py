import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bandwright.llm import edit_keys, expressions
from tests.llm.corpora import sorted_rows, make_text, table
from tests.llm.test_line_dedup import edit_distance


def test_within_edits_strips_common_prefix_and_suffix(spark, monkeypatch):
    def fail_on_long_input(left, right, max_edits):
        return F.when(
            F.length(left) > 100, F.raise_error("too long").cast("boolean")
        ).otherwise(False)

    monkeypatch.setattr(expressions, "exceeds_edits", fail_on_long_input)
    infix_pairs = [(make_text(n, n), make_text(9 - n, 50 + n)) for n in range(1, 9)] + [
        ("é", "ѩ"),
        ("ab", "abab"),
        ("𐐨a", "a𐐨"),
    ]
    rows = [
        (
            f"{prefix}{a}{suffix}",
            f"{prefix}{b}{suffix}",
            edit_distance(a, b) + slack,
            slack,
        )
        for prefix, suffix in (
            (make_text(90, 1), ""),
            ("", make_text(90, 2)),
            (make_text(300, 3), make_text(41, 4)),
        )
        for a, b in infix_pairs
        for slack in (-1, 0)
    ]
    pairs = table(spark, rows, "a string, b string, allowed int, slack int")
    matches = pairs.filter(expressions.within_edits(pairs.a, pairs.b, pairs.allowed))
    assert sorted_rows(matches) == sorted_rows(row for row in rows if row[3] == 0)


def test_blocking_keys_select_smallest_hashes_without_full_sort(spark):
    def get_smallest_hashes(text):
        hashes = [
            xxh64_intdigest(text[i : i + 16].encode("utf-16-be"), 42)
            for i in range(len(text) - 15)
        ]
        return np.unique(np.array(hashes, "uint64").view("int64"))[:24].tolist()

    texts = [make_text(n, n) for n in (*range(16, 200), 3000)] + [
        " ".join([make_text(n, n)] * 60) for n in range(1, 12)
    ]
    df = table(spark, list(enumerate(texts)))
    assert sorted_rows(
        df.select("doc_id", edit_keys.edit_blocking_keys(df.text, 0.8))
    ) == sorted_rows(enumerate(map(get_smallest_hashes, texts)))
    assert (
        df.select(F.max(F.size(edit_keys._candidate_hashes(df.text, 16)))).first()[0]
        < 100
    )
