"""Test the conversation trie against brute-force prefix enumeration. All chat turns are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit, size, split

from beamledger.llm import prefix_trie, queries, sql
from beamledger.llm.prefix_trie import build_prefix_trie
from beamledger.session import BROADCAST_BYTES, TASK_ROWS, clone_session
from tests.llm.brute_force import group_ordered_turns, prefix_rows
from tests.llm.prose import collect_sorted_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def generate_skewed_conversations():
    """Yield turn rows where a third of the conversations are identical and the rest diverge at every depth."""
    rng = random.Random(0)
    for conv_id in range(-40, 260):
        texts = (
            "aaaa"
            if conv_id % 3 == 0
            else rng.choices(["a", "a", "bb", "𝒳yz"], k=rng.randint(1, 6))
        )
        yield from ((conv_id, turn, "user", text) for turn, text in enumerate(texts))


def test_query_and_sql_match_brute_force_on_sample_conversations(compiled, samples):
    rows = pq.read_table(samples / "sf0.01" / "conversations.parquet").to_pylist()
    expected = prefix_rows(group_ordered_turns(row.values() for row in rows))
    assert (
        collect_sorted_tuples(
            queries.conversation_prefixes(compiled, samples / "sf0.01")
        )
        == expected
    )
    relation = duckdb.read_parquet(f"{samples}/sf0.01/conversations.parquet")
    assert (
        sorted(relation.query("conversations", sql.CONVERSATION_PREFIXES).fetchall())
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_cross_shard_nodes_with_full_and_truncated_splitters(spark, broadcast_bytes):
    session = clone_session(spark, {TASK_ROWS: 70, BROADCAST_BYTES: broadcast_bytes})
    rows = list(generate_skewed_conversations())
    conversations = group_ordered_turns(rows)
    trie = build_prefix_trie(session.createDataFrame(rows, TURN_SCHEMA))
    assert collect_sorted_tuples(trie.nodes) == prefix_rows(conversations)
    assert collect_sorted_tuples(trie.endings) == [
        (
            conv_id,
            min(
                other_id
                for other_id in conversations
                if conversations[other_id][: len(turns)] == turns
            ),
            len(turns),
        )
        for conv_id, turns in conversations.items()
    ]


def test_duplicate_conversations_are_distributed_across_shards(spark):
    session = clone_session(spark, {TASK_ROWS: 70})
    paths = prefix_trie._build_paths(
        session.createDataFrame(generate_skewed_conversations(), TURN_SCHEMA),
        None,
        length("text"),
    )
    splitter_trie = prefix_trie._build_splitter_trie(paths)
    shards = [
        splitter_trie.shard_of((row.path, row.conv_id))
        for row in paths.frame.where("conv_id % 3 = 0").collect()
    ]
    assert max(map(shards.count, shards)) <= 70 // 5 + 1


def test_handles_edge_case_rows(spark):
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", "z"),
            (1, 0, "user", "é"),
            (1, 0, "assistant", "zz"),
        ],
        *[
            (2, 5, "", ""),
            (2, 6, "assistant", "zz"),
            (2, 7, "user", "z"),
            (2, 7, "user", "z"),
        ],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "user", "nobody's")],
        *[
            (5, 0, "user", "long " * 200_000),
            (6, 0, "user", "long " * 200_000),
            (7, 0, "user", "long " * 200_001),
        ],
        *[(8, None, "user", "b"), (8, None, "user", "a"), (9, 1, "user", "a")],
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        {"path": lit(1), "step": lit(2), "depth": lit("x")}
    )
    conv_ids_df = spark.createDataFrame(
        [(0,), (0,), (1,), (None,), (10,)], "conv_id long"
    )
    assert collect_sorted_tuples(
        build_prefix_trie(turns_df, conv_ids_df).nodes
    ) == prefix_rows({0: [], 10: [], **group_ordered_turns(rows)})
    assert build_prefix_trie(turns_df.limit(0)).nodes.isEmpty()


def test_savings_use_custom_size_expression(spark):
    turns_df = spark.createDataFrame(
        [(conv_id, 0, "user", "two words") for conv_id in range(4)], TURN_SCHEMA
    )
    nodes_df = build_prefix_trie(turns_df, size=size(split("text", " "))).nodes
    assert [row.saved_tokens for row in nodes_df.collect()] == [6, 6]
