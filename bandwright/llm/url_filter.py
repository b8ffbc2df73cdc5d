"""URL allow and block rules, evaluated exactly with a Bloom filter cascade (Larisch et al., 2017).

A rule's key is its host followed by its path. Each URL has a few candidate keys, and the candidate keys of the whole
corpus form the universe. Level 0 holds the included keys, level 1 the universe's false positives from level 0, level 2
the included keys that are false positives from level 1, and so on until a level has none. The cascade takes a few
bytes per rule regardless of rule length, so it can be broadcast and applied to the corpus without a join.
"""

from itertools import repeat
from math import ceil, log, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.llm.bloom import BloomFilter, build_bloom_filter
from bandwright.operators.lookups import MaterializedTable

ALLOW, BLOCK = "allow", "block"

# Each level has a false positive rate of about 1 in 2 ** _PROBES_PER_LEVEL.
_PROBES_PER_LEVEL = 4


class BloomCascade(NamedTuple):
    levels: list[BloomFilter]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test membership: members pass an odd number of levels. Exact for the included keys and the universe."""
        is_member = np.zeros(len(keys), bool)
        active_indices = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            active_indices = active_indices[
                level.passing(_hash_keys(keys.take(active_indices), depth))
            ]
            is_member[active_indices] = depth % 2 == 0
        return is_member


def build_bloom_cascade(
    included: DataFrame, universe: DataFrame, max_bytes: int
) -> BloomCascade:
    """Build a cascade for the `key` column of `included`. `universe` may contain duplicates and included keys."""
    n_universe = universe.agg(F.approx_count_distinct("key")).first()[0]
    level_keys = MaterializedTable(included.select("key").distinct())
    excluded_df = universe.select("key")
    levels = []
    while level_keys.n_rows:
        depth = len(levels)
        # Size the first level to yield about as many false positives as it has keys, so it grows with log(universe).
        n_probes = (
            _PROBES_PER_LEVEL
            if depth
            else max(_PROBES_PER_LEVEL, ceil(log2(1 + n_universe / level_keys.n_rows)))
        )
        n_bits = ceil(level_keys.n_rows * n_probes / log(2))
        if n_bits // 8 + sum(level.cells.nbytes for level in levels) > max_bytes:
            raise ValueError(
                f"the filter cascade needs more than max_bytes={max_bytes}"
            )
        levels.append(
            build_bloom_filter(
                level_keys.rows.select(_hash_column(depth)), n_bits, n_probes
            )
        )
        hits_df = _filter_by_level(excluded_df, levels[-1], depth)
        level_keys, excluded_df = (
            MaterializedTable(
                hits_df if depth else hits_df.distinct().subtract(level_keys.rows)
            ),
            level_keys.rows,
        )
    return BloomCascade(levels)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    max_bytes: int = 256 << 20,
) -> DataFrame:
    """Add the columns `host`, `path`, `rule` (the best matching rule's key, or null) and `verdict`.

    `rules` has the columns verdict, host and path. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest key takes precedence, then the longer host, then "block". If no rule matches,
    `default` applies. A null rule path is treated as empty, and rules without a host or verdict are ignored.

    The job fails if a verdict is not "allow" or "block", if a non-empty path does not start with a slash, or if a
    cascade exceeds `max_bytes` (the default fits about 50 million rules). A URL that is null or lacks "://" gets an
    empty host and path.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}, not {default!r}")
    rule_keys = MaterializedTable(
        _build_rule_keys(rules),
        label_counts=F.collect_set("n_labels"),
        path_lengths=F.collect_set("path_length"),
    )
    parsed_df = pages.withColumns(_parse_host_and_path(url_col))
    candidates = _candidate_keys(
        rule_keys.measures["label_counts"], rule_keys.measures["path_lengths"]
    )
    broadcast_cascades = pages.sparkSession.sparkContext.broadcast(
        (
            build_bloom_cascade(
                rule_keys.rows,
                parsed_df.select(F.explode(candidates).alias("key")),
                max_bytes,
            ),
            build_bloom_cascade(
                rule_keys.rows.filter("blocks"), rule_keys.rows, max_bytes
            ),
        )
    )

    @F.arrow_udf("rule string, blocks boolean")
    def find_first_match(keys: pa.Array) -> pa.Array:
        rule_cascade, block_cascade = broadcast_cascades.value
        encoded = keys.flatten().dictionary_encode()
        hits = np.flatnonzero(
            rule_cascade.contains(encoded.dictionary)[encoded.indices.to_numpy()]
        )
        matched_rows, first_hits = np.unique(
            pc.list_parent_indices(keys).to_numpy()[hits], return_index=True
        )
        matched_keys = encoded.take(hits[first_hits]).dictionary_decode()
        match_indices = pc.index_in(
            pa.array(np.arange(len(keys))), pa.array(matched_rows)
        )
        columns = [matched_keys, pa.array(block_cascade.contains(matched_keys))]
        return pa.StructArray.from_arrays(
            [column.take(match_indices) for column in columns], ["rule", "blocks"]
        )

    # Spark cannot pass an expression with nested lambdas to a Python UDF, so evaluate it in a single-row explode first.
    candidates_df = parsed_df.withColumn("rule", F.explode(F.array(candidates)))
    rule_match = find_first_match("rule")
    verdict = (
        F.when(rule_match["blocks"], BLOCK)
        .when(~rule_match["blocks"], ALLOW)
        .otherwise(default)
    )
    return candidates_df.withColumns({"rule": rule_match["rule"], "verdict": verdict})


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _parse_host_and_path(url_col: str) -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.ifnull(url_col, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    path = F.ifnull("path", F.lit(""))
    key = F.concat(_ascii_lower(F.col("host")), path)
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & ~F.col("host").contains("/")
        & path.rlike(r"^(/|\z)")
    )
    validation_error = F.raise_error(
        F.format_string("invalid rule: %s %s %s", "verdict", "host", "path")
    )
    return rules.filter("verdict IS NOT NULL AND host != ''").select(
        F.when(is_valid, key).otherwise(validation_error).alias("key"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.size(F.split("host", r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )


def _candidate_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Combine `host` suffixes and `path` prefixes of the sizes used by the rules, highest precedence first."""
    counts = F.filter(
        F.lit(label_counts).cast("array<int>"),
        lambda count: count <= F.size(F.split("host", r"\.")),
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )

    def build_candidate(count: Column, length: Column) -> Column:
        domain = F.call_function("substring_index", F.col("host"), F.lit("."), -count)
        key = F.concat(domain, F.left(F.col("path"), length))
        return F.struct(
            (F.length(domain) + length).alias("length"),
            count.alias("n_labels"),
            key.alias("key"),
        )

    keys = F.flatten(
        F.transform(
            counts,
            lambda count: F.transform(
                lengths, lambda length: build_candidate(count, length)
            ),
        )
    )
    return F.sort_array(keys, asc=False)["key"]


def _hash_keys(keys: pa.Array, depth: int) -> np.ndarray:
    """Hash the keys with `depth` as the seed, so that a collision at one level is resolved at the next."""
    return np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            keys.cast(pa.large_binary()).to_pylist(),
            repeat(depth),
        ),
        np.uint64,
    )


def _hash_column(depth: int) -> Column:
    return F.arrow_udf(
        lambda keys: pa.array(_hash_keys(keys, depth).view(np.int64)), "long"
    )("key")


def _filter_by_level(keys: DataFrame, level: BloomFilter, depth: int) -> DataFrame:
    broadcast_level = keys.sparkSession.sparkContext.broadcast(level)

    def probe(batches):
        for batch in batches:
            unique_keys = batch["key"].unique()
            yield pa.record_batch(
                {
                    "key": unique_keys.take(
                        broadcast_level.value.passing(_hash_keys(unique_keys, depth))
                    )
                }
            )

    return keys.mapInArrow(probe, "key string")
