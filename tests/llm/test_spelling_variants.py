"""Test spelling variants against brute-force edit enumeration. All words and misspellings are synthetic."""

import random
from itertools import permutations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from beamledger.llm import queries, sql
from beamledger.llm.frames import stage_dataframe
from beamledger.llm.frequency_trie import FrequencyTrie, WordTrie, code_points
from beamledger.llm.spelling_variants import (
    group_spelling_variants,
    find_one_edit_pairs,
    extract_word_occurrences,
)
from tests.llm.brute_force import extract_letter_runs, spelling_rows
from tests.llm.prose import collect_sorted_tuples


def make_words_df(session, words):
    return session.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))


def test_search_returns_exactly_the_smaller_vectors_within_edit_budget(monkeypatch):
    monkeypatch.setattr("beamledger.llm.frequency_trie._BRANCHES_AT_ONCE", 50)
    vectors = np.random.default_rng(0).integers(0, 3, (300, 5), np.int32)
    trie = FrequencyTrie(vectors)
    leaves = (leaf for batch in trie.search(vectors) for leaf in zip(*batch))
    actual = sorted((i, j) for i, start, end in leaves for j in trie.order[start:end])
    deltas = {(i, j): vectors[j] - vectors[i] for i in range(300) for j in range(300)}
    assert actual == [
        pair
        for pair, delta in deltas.items()
        if list(delta[delta != 0]) in ([], [-1], [-1, 1])
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.sets(st.text("abcÀ𝒳", max_size=5), min_size=1, max_size=40),
    st.sampled_from([1, 2, 32]),
)
def test_trie_finds_all_words_at_edit_distance_one(words, n_groups):
    words = sorted(words)
    encoded_words = code_points(pa.array(words))
    neighbor_counts = np.zeros(len(words), int)
    for query_ids, neighbor_ids, is_mutual in WordTrie(encoded_words, n_groups).near(
        encoded_words
    ):
        np.add.at(neighbor_counts, np.append(query_ids, neighbor_ids[~is_mutual]), 1)
    assert list(neighbor_counts) == [row[4] for row in spelling_rows(words, 0, 1)]


def test_query_and_sql_match_brute_force_on_sample_corpus(spark, samples):
    texts = pq.read_table(samples / "sf0.001" / "documents.parquet")["text"].to_pylist()
    expected = spelling_rows(
        word for text in texts for word in extract_letter_runs(text)
    )
    assert (
        collect_sorted_tuples(queries.spelling_variants(spark, samples / "sf0.001"))
        == expected
    )
    assert any(row[4] for row in expected)
    relation = duckdb.read_parquet(f"{samples}/sf0.001/documents.parquet")
    assert (
        sorted(relation.query("documents", sql.SPELLING_VARIANTS).fetchall())
        == expected
    )


def test_resolves_chains_and_ties_across_many_shards(tight):
    rng = random.Random(0)
    words = {"".join(rng.choices("abeé", k=rng.randint(3, 6))) for _ in range(900)}
    occurrences = [
        word for word in sorted(words) for _ in range(rng.choice([1, 2, 2, 4, 8, 16]))
    ]
    expected = spelling_rows(occurrences, 4, 2, 2)
    assert (
        collect_sorted_tuples(
            group_spelling_variants(make_words_df(tight, occurrences), 4, 2, 2)
        )
        == expected
    )
    assert any(form and form != root for _, form, root, *_ in expected)


def test_large_anagram_leaf_is_distributed_across_tasks(tight):
    words = [
        "".join(letters) for size in (6, 5) for letters in permutations("abcdef"[:size])
    ]
    pairs_df = find_one_edit_pairs(
        stage_dataframe(
            make_words_df(tight, words).withColumn("n", lit(1).cast("long"))
        )
    )
    rows = pairs_df.select("word", "other", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (word, word.replace("f", "")) for word in words[:720]
    ]
    anagram_pairs_df = find_one_edit_pairs(
        stage_dataframe(
            make_words_df(tight, [*words[:720], "abcdefg"]).withColumn(
                "n", lit(1).cast("long")
            )
        )
    )
    assert anagram_pairs_df.rdd.getNumPartitions() > 5 and anagram_pairs_df.count() == 1


def test_handles_edge_case_rows(documents, spark):
    long_word = "ab" * 50_000
    texts = [
        None,
        "",
        "12 ...",
        "ÉCOLES écoles×x Écoles " * 5,
        f"{long_word} " * 25 + f"{long_word}c " * 5,
    ]
    rows = [
        *enumerate(texts),
        (None, "Repeated " * 2),
        (9, "repeated"),
        (9, "repeated"),
        (9, "repeated"),
    ]
    words_df = extract_word_occurrences(
        documents(rows).withColumns({"word": lit(1), "n": lit("x")})
    )
    assert collect_sorted_tuples(
        group_spelling_variants(words_df.withColumns({"n": lit(0), "form": lit(0)}))
    ) == [
        (long_word, None, long_word, 25, 1, None),
        (long_word + "c", long_word, long_word, 5, 1, 25),
        ("repeated", None, "repeated", 5, 0, None),
        ("Écoles", None, "Écoles", 10, 0, None),
        ("écoles×x", None, "écoles×x", 5, 0, None),
    ]
    assert group_spelling_variants(
        make_words_df(spark, [None] * 9).union(words_df.select("word").limit(0))
    ).isEmpty()
    with pytest.raises(ValueError, match="circle"):
        group_spelling_variants(words_df, ratio=1)
