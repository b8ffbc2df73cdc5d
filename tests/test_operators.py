"""Tests for vocabularies, lookup joins, ranking and ID sets on both the small- and large-data code paths."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bandwright.limits import BROADCAST_BYTES, MODEL_BYTES
from bandwright.operators.id_sets import IdSet, count_ids, pack_ids, unpack_ids
from bandwright.operators.lookups import lookup_join
from bandwright.operators.ranking import with_row_number
from bandwright.operators.vocabulary import Vocabulary
from bandwright.sources.tables import create_local_df
from tests.support import sorted_rows


@pytest.fixture(params=[BROADCAST_BYTES.default, 40], ids=["broadcast", "shuffled"])
def any_size(request, configured):
    with configured(
        {BROADCAST_BYTES.key: request.param, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


def texts(spark, values):
    return create_local_df(spark, [{"text": value} for value in values], "text string")


def ids(spark, values):
    return create_local_df(
        spark, [{"request_id": value} for value in values], "request_id bigint"
    )


def test_vocabulary_is_ordered_by_frequency_then_code_point(spark):
    df = texts(
        spark, ["b", "b", None, None, None, "a", "Z", "2", "10", "", "\U0001f697", "４"]
    )
    assert Vocabulary(df, ["text"]).levels(["text"])["text"] == [
        "b",
        "",
        "10",
        "2",
        "Z",
        "a",
        "４",
        "\U0001f697",
    ]


def test_encode_applies_each_unknown_value_policy(spark, any_size):
    vocabulary = Vocabulary(texts(spark, "bba"), ["text"])
    df = texts(spark, ["a", "b", "new", None])
    known_codes = {"a": 1, "b": 0}
    assert dict(vocabulary.encode(df, "skip").collect()) == known_codes
    assert dict(vocabulary.encode(df, "keep").collect()) == known_codes | {
        "new": 2,
        None: 2,
    }
    assert dict(vocabulary.encode(df, "null").collect()) == known_codes | {
        "new": None,
        None: None,
    }
    with pytest.raises(PySparkException, match="null or unseen value in text"):
        vocabulary.encode(df).collect()
    with pytest.raises(ValueError, match="must be one of"):
        vocabulary.encode(df, "guess")


def test_decode_rejects_out_of_vocabulary_codes(spark, any_size):
    vocabulary = Vocabulary(texts(spark, "bba"), ["text"])

    def decode(code):
        return vocabulary.decode(
            create_local_df(spark, [{"code": code}], "code double"),
            "text",
            "code",
            "found",
        ).collect()

    assert decode(1) == [(1, "a")]
    for code in (2, -1, 0.5, None):
        with pytest.raises(PySparkException, match="no value of text has the code"):
            decode(code)


def test_collecting_oversized_vocabulary_raises(spark, configured):
    with configured({MODEL_BYTES.key: 10}), pytest.raises(
        ValueError, match=MODEL_BYTES.key
    ):
        Vocabulary(texts(spark, "abc"), ["text"]).levels(["text"])


def test_lookup_join_preserves_hot_rare_unmatched_and_null_keys(spark, any_size):
    keys = [*[7] * 100, *range(20), None, None]
    lookup_df = spark.range(15).selectExpr("id AS request_id", "-id AS found")
    expected = [(key, -key if key is not None and key < 15 else None) for key in keys]
    assert sorted_rows(
        lookup_join(ids(spark, keys), lookup_df, "request_id")
    ) == sorted(expected, key=repr)


def test_row_numbering_distributes_large_group_across_partitions(spark, configured):
    df = spark.range(3000).selectExpr("id", "least(id DIV 10, 2) AS kind")
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_row_number(
            df, ["kind"], [F.desc("id")], "position", largest_group_bytes=1 << 40
        )
        rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert {row.id: row.position for row in rows} == {
        i: (9, 19, 2999)[min(i // 10, 2)] - i for i in range(3000)
    }
    assert len({row.task for row in rows if row.kind == 2}) == 8


def test_packed_ids_round_trip_without_duplicates(spark):
    values = [
        -(2**63),
        2**63 - 1,
        *range(-70, 70),
        *[63] * 50,
        *random.Random(0).choices(range(10**6), k=200),
    ]
    packed = pack_ids(ids(spark, values))
    assert sorted(row.request_id for row in unpack_ids(packed).collect()) == sorted(
        set(values)
    )
    assert count_ids(packed).collect() == [(len(set(values)),)]


@pytest.mark.parametrize(
    "members", [set(), {-1, 0, 63, 64, 200, 2**40}], ids=["empty", "filled"]
)
def test_id_set_selects_and_removes_members(spark, any_size, members):
    all_ids = set(range(-100, 300))
    df = ids(spark, all_ids)
    id_set = IdSet.of(ids(spark, members))

    def collect_ids(result_df):
        return {row.request_id for row in result_df.collect()}

    assert collect_ids(id_set.remove_from(df)) == all_ids - members
    assert collect_ids(unpack_ids(id_set.intersect(pack_ids(df)))) == all_ids & members
    assert collect_ids(id_set.narrow(df)) >= all_ids & members
