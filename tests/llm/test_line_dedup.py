import random
import re
from functools import cache
from string import ascii_lowercase

import pytest
import regex
from pyspark.sql import functions as F

from bandwright.llm import expressions, line_dedup
from bandwright.llm.components import Components
from bandwright.llm.expressions import within_edits
from bandwright.llm.line_dedup import deduplicate_lines
from bandwright.sources.folders import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    sorted_rows,
    connected_components,
    edge_case_documents,
    make_text,
    table,
    with_clashing_columns,
    words,
)


def make_line_variant(seed):
    """Return one of three base lines with up to two words replaced and, for some seeds, its words rotated."""
    rng = random.Random(seed)
    tokens = words(45, seed % 3)
    for word in words(rng.randrange(3), seed + 100):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens[20:] + tokens[:20] if seed % 7 == 0 else tokens)


DOCS = [
    *(
        (
            doc_id,
            f"{make_text(8, 200 + doc_id)}\n{make_line_variant(doc_id)}\n\nAll rights reserved.",
        )
        for doc_id in range(70)
    ),
    (70, "ALL  rights, reserved\r\n---\n---\nÉté 1\nété: 1!\nété 2\n"),
    (71, "All rights reserved."),
    *edge_case_documents(),
]


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@cache
def positions(text):
    return {
        char: sum(1 << i for i, text_char in enumerate(text) if text_char == char)
        for char in set(text)
    }


def is_similar(a, b):
    """Return whether edit similarity is at least 0.8, using the longest common subsequence to lower-bound the distance."""
    max_edits = max(len(a), len(b)) // 5
    masks = positions(a)
    unmatched = (1 << len(a)) - 1
    if abs(len(a) - len(b)) > max_edits:
        return False
    for char in b:
        matches = unmatched & masks.get(char, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return (unmatched % (1 << len(a))).bit_count() <= max_edits and edit_distance(
        a, b
    ) <= max_edits


@pytest.fixture(scope="module")
def expected():
    def normalise_line(line):
        return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))

    docs = sorted(set(DOCS), key=lambda doc: corpora.null_first(doc[0]))
    normalised_lines = {
        normalised
        for _, text in docs
        for normalised in map(normalise_line, (text or "").split("\n"))
        if normalised
    }
    groups = connected_components(sorted(normalised_lines), is_similar)
    seen = set()
    rows = []
    assert max(map(len, groups.values())) > 2
    for doc_id, text in docs:
        lines, removed = text.split("\n") if text else [], []
        for line_no, normalised in enumerate(map(normalise_line, lines)):
            removed += [line_no] * (normalised in seen)
            seen |= groups.get(normalised, set())
        cleaned_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        rows.append((doc_id, text and cleaned_text, len(lines), removed))
    return rows


@pytest.mark.parametrize(
    "limits, tile_size",
    [({}, 256), (corpora.NO_BROADCAST_CONF, 3)],
    ids=["usual", "crowded"],
)
def test_removed_lines_match_brute_force(
    spark, configured, executed_plans, expected, limits, tile_size
):
    docs = with_clashing_columns(table(spark, DOCS))
    with configured(limits):
        cleaned = deduplicate_lines(docs, tile_size=tile_size)
        assert sorted_rows(
            cleaned.select("doc_id", "text", "n_lines", "removed_lines")
        ) == sorted_rows(expected)
    assert cleaned.columns == [*docs.columns, "n_lines", "removed_lines"]
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", executed_plans())


def replace_words(line, seed):
    """Replace up to a third of the words in `line` while staying within the similarity threshold."""
    tokens = line.split()
    for i in random.Random(seed).sample(range(len(tokens)), len(tokens) // 3):
        candidate = [*tokens[:i], *words(1, f"{seed} {i}"), *tokens[i + 1 :]]
        tokens = candidate if is_similar(line, " ".join(candidate)) else tokens
    return " ".join(tokens)


def add_typos(line, n_typos, seed):
    """Return `line` with `n_typos` random character deletions, substitutions or insertions."""
    chars, rng = list(line), random.Random(seed)
    for i in rng.sample([i for i, char in enumerate(line) if char != " "], n_typos):
        chars[i] = rng.choice(("", "x", f"x{chars[i]}"))
    return "".join(chars)


def test_detects_near_duplicates_by_edit_similarity_alone(spark):
    pairs = [
        (line := make_text(n, 3000 + n), replace_words(line, n)) for n in range(5, 65)
    ]
    pairs += [
        (line := make_text(n, 4000 + n), add_typos(line, len(line) // 20, n))
        for n in range(5, 65)
    ]
    pairs += [
        (line := "".join(words(5, 5000 + n))[:n], add_typos(line, n // 5, n))
        for n in range(5, 17)
    ]
    assert all(is_similar(*pair) for pair in pairs)
    cleaned = deduplicate_lines(
        table(spark, [(i, "\n".join(pair)) for i, pair in enumerate(pairs)])
    )
    assert sorted_rows(cleaned.select("doc_id", "removed_lines")) == sorted_rows(
        (i, [1]) for i in range(len(pairs))
    )


def test_very_long_lines_are_compared_in_full(spark):
    tokens = words(1200, 5)
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:600] + tokens[:1] + tokens[600:])),
    ]
    rows.append((3, " ".join(tokens[:600] + tokens[:599:-1])))
    assert sorted_rows(
        deduplicate_lines(table(spark, rows)).select("doc_id", "removed_lines")
    ) == [(1, []), (2, [0]), (3, [])]


def test_very_long_lines_match_shorter_near_duplicates(spark):
    tokens = words(16_400, 6)
    rows = [
        (1, " ".join(tokens[:16_380])),
        (2, " ".join(tokens)),
        (3, make_text(70_000, 7)),
    ]
    assert sorted_rows(
        deduplicate_lines(table(spark, rows)).select("doc_id", "removed_lines")
    ) == [(1, []), (2, [0]), (3, [])]


def test_within_edits_fast_paths_match_exact_edit_distance(spark):
    rng = random.Random(0)
    lines = [
        " ".join(rng.choices(["a", "b", "ab", "ébb"], k=rng.randint(1, 5)))
        for _ in range(3000)
    ]
    rows = [
        (a, b, edit_distance(a, b) + slack)
        for a, b in zip(lines, lines[1:])
        for slack in (-1, 0, 3)
        if a != b
    ]
    pairs = table(spark, rows, "a string, b string, allowed int")
    similar_pairs = pairs.where(within_edits(pairs.a, pairs.b, pairs.allowed))
    assert sorted_rows(similar_pairs) == sorted_rows(
        row for row in rows if edit_distance(*row[:2]) <= row[2]
    )


def count_pairs_exceeding_edits(spark, rows):
    pairs = table(spark, rows, "a string, b string, allowed int")
    codes = map(expressions.character_codes, (pairs.a, pairs.b))
    return pairs.where(expressions.exceeds_edits(*codes, pairs.allowed)).count()


def test_prefilter_rejects_lines_sharing_only_a_passage(spark):
    passage = make_text(5, 6000)
    pairs = [
        (f"{make_text(n, 6001)} {passage}", f"{make_text(n, 6002)} {passage}")
        for n in (40, 100, 400, 1500)
    ]
    assert count_pairs_exceeding_edits(
        spark, [(a, b, max(len(a), len(b)) // 5) for a, b in pairs]
    ) == len(pairs)


def test_prefilter_never_rejects_lines_within_edit_threshold(spark):
    # Random characters of one to four UTF-8 bytes, so the prefilter counts nearly every edit.
    rng, rows = random.Random(1), []
    alphabet = [
        chr(start + i) for start in (0x30, 0x430, 0x4E20, 0x10410) for i in range(40)
    ]
    for length in (*range(1, 400, 3), 2500, 6000, 12_000):
        line = "".join(rng.choices(alphabet, k=length))
        n_edits = length // 5
        for n_moved in (0, n_edits // 4, n_edits // 2):
            chars = list(line[n_moved:] + line[:n_moved])
            for i in rng.sample(range(0, length, 4), n_edits - 2 * n_moved):
                chars[i] = rng.choice(("", "x", f"x{chars[i]}"))
            rows.append((line, "".join(chars), n_edits))
        rows += [
            (line, line[n_edits:], n_edits),
            (line, line[: length - n_edits], n_edits),
        ]
    assert (
        count_pairs_exceeding_edits(
            spark, [*rows, *((b, a, max_edits) for a, b, max_edits in rows)]
        )
        == 0
    )


def test_detects_typo_variants_with_shared_passage_across_tiles(spark):
    passage = make_text(12, 7000)
    suffixes = [make_text(12, 7001 + i) for i in range(30)]
    # Add enough typos that only the shared passage can generate a candidate pair.
    misspelt_suffixes = [re.sub(r"(.{5})\w", r"\1x", suffix) for suffix in suffixes]
    docs = table(
        spark,
        list(
            enumerate(f"{passage} {suffix}" for suffix in suffixes + misspelt_suffixes)
        ),
    )
    cleaned = deduplicate_lines(docs, tile_size=7)
    assert sorted_rows(cleaned.select("doc_id", "removed_lines")) == sorted_rows(
        (i, [0] * (i >= 30)) for i in range(60)
    )


def test_skips_edit_distance_for_lines_sharing_only_a_passage(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "within_edits", lambda text, *_: F.raise_error(text).cast("boolean")
    )
    docs = table(
        spark,
        [(i, f"{make_text(50, 8001 + i)} {make_text(8, 8000)}") for i in range(12)],
    )
    assert sorted_rows(
        deduplicate_lines(docs).select("doc_id", "removed_lines")
    ) == sorted_rows((i, []) for i in range(12))


def test_skewed_bucket_keeps_each_shuffle_below_corpus_size(
    spark, monkeypatch, largest_shuffle
):
    monkeypatch.setattr(line_dedup, "_MIN_WAVE_CHARS", 1)
    lines = [f"{make_text(100, 9000)} {make_text(900, 9001 + i)}" for i in range(20)]
    lines += [f"{line} and more" for line in lines[:6]]
    cleaned = deduplicate_lines(table(spark, list(enumerate(lines))), tile_size=8)
    assert sorted_rows(cleaned.select("doc_id", "removed_lines")) == sorted_rows(
        (i, [0] * (i >= 20)) for i in range(26)
    )
    assert largest_shuffle(in_bytes=True) < sum(map(len, lines))


def test_shared_passage_is_tiled_in_only_one_bucket(spark, largest_shuffle):
    lines = [f"{make_text(20, 9500)} {make_text(25, 9501 + i)}" for i in range(150)]
    lines += [f"{line} and more" for line in lines[:10]]
    cleaned = deduplicate_lines(table(spark, list(enumerate(lines))), tile_size=4)
    assert sorted_rows(cleaned.select("doc_id", "removed_lines")) == sorted_rows(
        (i, [0] * (i >= 150)) for i in range(160)
    )
    assert largest_shuffle() < 2 * len(lines) ** 2 // 4


def test_cluster_with_varied_line_lengths_is_connected_by_few_edges(spark, monkeypatch):
    edge_counts = []

    def components_spy(links, max_links):
        links = materialize(links)
        edge_counts.append(links.count())
        return Components(links, max_links)

    monkeypatch.setattr(line_dedup, "Components", components_spy)
    cleaned = deduplicate_lines(
        table(spark, [(i, make_text(40 + i, 9700)) for i in range(150)])
    )
    assert sorted_rows(cleaned.select("doc_id", "removed_lines")) == sorted_rows(
        (i, [0] * (i > 0)) for i in range(150)
    )
    assert max(edge_counts) < 4 * 150


def test_length_filter_prunes_skewed_bucket_without_missing_matches(
    spark, largest_shuffle
):
    # Random-letter suffixes. Each line has a near-duplicate that is longer by the maximum number of edits allowed.
    passage = make_text(60, 9800)
    lengths = [4 * int(200 * 1.012**i) for i in range(100)]
    suffixes = [
        "".join(random.Random(n).choices(ascii_lowercase, k=2 * n)) for n in lengths
    ]
    lines = [
        f"{passage} {suffix}"[: n + extra * n // 4]
        for extra in (0, 1)
        for n, suffix in zip(lengths, suffixes)
    ]
    cleaned = deduplicate_lines(table(spark, list(enumerate(lines))), tile_size=2)
    assert sorted_rows(cleaned.select("doc_id", "removed_lines")) == sorted_rows(
        (i, [0] * (i >= 100)) for i in range(200)
    )
    assert largest_shuffle() < len(lines) ** 2 // 3


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(table(spark, [])).collect() == []
