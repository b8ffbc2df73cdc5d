import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bandwright.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.llm.corpora import (
    sorted_rows,
    edge_case_documents,
    table,
    with_clashing_columns,
)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 2, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, n_shards):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shards = table(spark, [(key,) for key in keys], "key long").select(
        "key", jump_hash(F.col("key"), n_shards)
    )
    assert dict(shards.collect()) == {
        key: reference_jump_hash(key, n_shards) for key in keys
    }


def test_resharding_moves_proportional_share_to_new_shard_only(spark):
    moved_counts = (
        rows_to_move(spark.range(50_000), 24, 25, "id")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert dict(moved_counts) == {24: pytest.approx(2000, rel=0.1)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, executed_plans):
    rows = [
        *((i, "a") for i in range(300)),
        *((7, str(i)) for i in range(150)),
        *edge_case_documents(),
    ]
    single_partition, multi_partition = (
        assign_shards(
            with_clashing_columns(table(spark, rows, partitions=n)), 5
        ).collect()
        for n in (1, 7)
    )
    assert sorted_rows(single_partition) == sorted_rows(
        multi_partition
    ) and sorted_rows(
        (row.doc_id, row.text) for row in single_partition
    ) == sorted_rows(
        rows
    )
    slots_by_shard = defaultdict(list)
    for row in single_partition:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(5)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in single_partition}) == len(dict(rows))
    assert not re.search("Python|Pandas|InArrow", executed_plans())


def test_written_shards_match_shard_assignments(spark, folder):
    docs = table(spark, edge_case_documents())
    write_shards(docs, folder, 3)
    assert sorted_rows(spark.read.parquet(folder)) == sorted_rows(
        assign_shards(docs, 3).drop("slot")
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(table(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(table(spark, []), 0)
