"""Tests for fan-out joins, whose output has many more rows than their inputs."""

from pyspark.sql.functions import spark_partition_id

from beamledger.operators.joins import lookup_join
from beamledger.operators.similarity_join import _with_key_ids, _signatures
from beamledger.session import BROADCAST_BYTES, TASK_ROWS, clone_session


def test_partition_size_stays_bounded_as_join_grows(spark):
    session = clone_session(spark, {BROADCAST_BYTES: 0, TASK_ROWS: 1000})
    for num_keys in (100, 400):
        df, lookup_df = (
            session.range(30 * num_keys).selectExpr(
                f"id % {num_keys} AS key", f"id AS {side}"
            )
            for side in "ab"
        )
        joined_df = lookup_join(df, lookup_df, "key", "inner", fans_out=True)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 900 * num_keys and max(partition_sizes) < 40_000


def test_character_counters_detect_repeated_insertions_of_same_letter(spark):
    def compute_counters(key):
        keys_df = _with_key_ids(spark.createDataFrame([(key,)], "key string"), ())
        return _signatures(keys_df, 85, ["grams"]).frame.first().counters

    baseline, *variants = map(
        compute_counters, ["beam works", "beaam works", "beaam waorks"]
    )
    assert [((baseline ^ variant) % 2**64).bit_count() for variant in variants] == [
        1,
        2,
    ]
