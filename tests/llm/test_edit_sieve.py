import random
import re
from string import ascii_lowercase

from pyspark.sql import functions as F

from bandwright.llm.edit_sieve import bit_planes, prefilter_pairs
from tests.llm.corpora import make_text, table


def surviving_pair_indices(spark, rows):
    """Return the indices of the (text_a, text_b, max_edits) rows that pass the prefilter.

    A max_edits of None defaults to the pair's exact Levenshtein distance.
    """
    texts = table(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "pair int, a string, b string, allowed int",
    )
    pairs = texts.select(
        "pair",
        *(bit_planes(texts.a).alias("left"), F.length("a").alias("left_length")),
        *(bit_planes(texts.b).alias("right"), F.length("b").alias("right_length")),
        F.coalesce("allowed", F.levenshtein("a", "b")).alias("allowed"),
    )
    return prefilter_pairs(pairs.repartition(4, "pair"), "pair").select("pair")


def test_prefilter_keeps_all_pairs_within_edit_threshold(spark):
    # Synthetic text of random one- to four-byte characters, so the prefilter counts nearly every edit.
    rng, rows = random.Random(2), []
    alphabet = [
        chr(base + offset)
        for base in (0x30, 0x430, 0x4E20, 0x10410)
        for offset in range(40)
    ]
    for length in (*range(1, 400), 1000, 1500, 2500, 6000):
        line, n_edits = "".join(rng.choices(alphabet, k=length)), length // 5
        for shift in (0, n_edits // 4, n_edits // 2):
            chars = list(line[shift:] + line[:shift])
            for pos in rng.sample(range(0, length, 4), n_edits - 2 * shift):
                chars[pos] = rng.choice(("", "x", f"x{chars[pos]}"))
            rows.append((line, "".join(chars), None))
        deletion_starts = (0, rng.randint(0, length - n_edits), length - n_edits)
        rows += [
            (line, line[:pos] + line[pos + n_edits :], n_edits)
            for pos in deletion_starts
        ]
        rows += [(line, re.sub("(.{4}).", r"\1", line), n_edits), (line, line, 0)]
    rows += [(b, a, max_edits) for a, b, max_edits in rows]
    assert surviving_pair_indices(spark, rows).count() == len(rows)


def test_prefilter_drops_pairs_sharing_only_a_suffix_at_any_length(spark):
    suffix = make_text(5, 6000)
    pairs = [
        (f"{make_text(n, 6001)} {suffix}", f"{make_text(n, 6002)} {suffix}")
        for n in (40, 100, 400, 1500, 5000)
    ]
    assert (
        surviving_pair_indices(
            spark, [(a, b, max(len(a), len(b)) // 5) for a, b in pairs]
        ).count()
        == 0
    )


def test_prefilter_drops_pair_with_substrings_shifted_too_far_near_ends(spark):
    # Synthetic text of random letters. Swap adjacent substrings at both ends and replace the middle.
    line, other = (
        "".join(random.Random(seed).choices(ascii_lowercase, k=490)) for seed in (3, 4)
    )
    prefix, suffix = (
        line[pos + 49 : pos + 98] + line[pos : pos + 49] for pos in (0, 392)
    )
    assert (
        surviving_pair_indices(
            spark, [(line, prefix + other[:294] + suffix, 98)]
        ).count()
        == 0
    )


def test_prefilter_keeps_pairs_with_clustered_insertions_and_deletions(spark):
    # Synthetic text of random letters. Substitutions outside the inserted and deleted spans keep the bound tight.
    rng, rows = random.Random(5), []
    for length in range(20, 1200):
        line = rng.choices(ascii_lowercase, k=length)
        chars = [" " if pos % 7 in (1, 5) else char for pos, char in enumerate(line)]
        for _ in range(rng.randint(1, 3)):
            pos, size = rng.choice((0, rng.randrange(length), len(chars))), rng.randint(
                1, length // 6
            )
            if rng.random() < 0.5:
                chars[pos:pos] = rng.choices(ascii_lowercase, k=size)
            else:
                del chars[max(pos - size, 0) : max(pos, size)]
        rows.append(("".join(line), "".join(chars), None))
    assert surviving_pair_indices(spark, rows).count() == len(rows)


def test_codegen_method_size_is_below_jit_limit(spark, configured, capsys):
    with configured({"spark.sql.adaptive.enabled": "false"}):
        surviving_pair_indices(spark, [("one", "two", 1)]).explain("codegen")
    plan = capsys.readouterr().out
    assert "unlike_0" in plan
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000
