"""Tests that recomputation after executor loss produces the same results."""

from pyspark.sql import functions as F

from bandwright.functions.sampling import split_counts
from bandwright.limits import BROADCAST_BYTES, SORT_BYTES
from bandwright.operators.counting import count_profiles
from bandwright.plans import features, features_sql, ingest
from bandwright.sources.folders import materialize
from tests.support import assert_matches_sql, sorted_rows


def simulate_executor_loss(spark):
    """Drop the shuffle output and cached blocks of the session's only executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def test_materialized_rows_are_not_recomputed(spark):
    random_uuid = F.expr("reflect('java.util.UUID', 'randomUUID')")
    materialized_df = materialize(
        spark.range(100).repartition(4).withColumn("token", random_uuid)
    )
    before = sorted_rows(materialized_df)
    simulate_executor_loss(spark)
    assert sorted_rows(materialized_df) == before


def test_csv_fold_assignment_is_stable_after_executor_loss(spark, training_dir):
    counts = split_counts(
        count_profiles(ingest.scan_csv(spark, training_dir), "buying", "doors"), 3
    )
    before = set(counts.collect())
    simulate_executor_loss(spark)
    assert set(counts.collect()) == before


def test_distributed_indexing_is_correct_after_executor_loss(
    spark, odd_dir, configured
):
    distributed_conf = {
        SORT_BYTES.key: 0,
        BROADCAST_BYTES.key: 90,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(distributed_conf):
        indexed_df = features.index_trim_codes(spark, odd_dir)
        indexed_df.collect()
        simulate_executor_loss(spark)
        assert_matches_sql(indexed_df, features_sql.INDEX_TRIM_CODES, odd_dir)
