"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from beamledger.llm import linking, queries, sql
from beamledger.llm.jaccard_join import drop_near_duplicates, jaccard_join
from beamledger.llm.parity_sketches import JaccardConfig, ShingleSets
from tests.llm.brute_force import jaccard_rows, build_shingles
from tests.llm.prose import apply_random_edits, generate_prose, collect_sorted_tuples


def generate_corpus(seed):
    """Generate near-duplicates on both sides of the threshold, a chain, dense and sparse clusters, and shared boilerplate."""
    rng = random.Random(seed)
    texts = []
    for n_words in (6, 9, 20, 35, 36, 37, 68, 130, 260, 520):
        original = generate_prose(rng, n_words)
        texts += [
            original,
            original.upper(),
            *(
                apply_random_edits(rng, original, n_words // step)
                for step in (15, 30, 30, 45, 90)
            ),
        ]
    chain_words = generate_prose(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [" ".join(chain_words[:n_words]) for n_words in (7, 8, 78, 79)]
    base_text = generate_prose(rng, 90)
    boilerplate = generate_prose(rng, 60, "bb")
    texts += [
        apply_random_edits(rng, base_text, rng.choice([0, 1, 1, 1, 2, 3]))
        for _ in range(650)
    ]
    texts += [
        f"{boilerplate}\n{generate_prose(rng, rng.randint(5, 70))}" for _ in range(120)
    ]
    return dict(zip(rng.sample(range(-500, 5_000), len(texts)), texts))


@pytest.mark.parametrize("session", ["compiled", "tight"])
def test_links_and_components_match_brute_force(request, documents, session):
    texts = generate_corpus(session)
    result_df = jaccard_join(documents(texts.items(), request.getfixturevalue(session)))
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint>"
    )
    assert collect_sorted_tuples(result_df) == jaccard_rows(texts)


def test_components_only_mode_limits_replication_of_large_sparse_cluster(
    documents, monkeypatch
):
    rng = random.Random(0)
    compare_tiles = linking._compare_tiles
    replica_counts = []

    def spy_compare_tiles(tiles_df, *args):
        replica_counts.append(tiles_df.where("id >= 10000").count())
        return compare_tiles(tiles_df, *args)

    monkeypatch.setattr(linking, "_compare_tiles", spy_compare_tiles)
    monkeypatch.setattr(linking, "_SLICE_ITEMS", 50)
    base_words = generate_prose(rng, 140).split()
    substitutions = ({n % 45 + 4: f"x{n}", n % 43 + 53: f"y{n}"} for n in range(1_000))
    sparse_cluster = (
        " ".join(edits.get(i, word) for i, word in enumerate(base_words))
        for edits in substitutions
    )
    texts = generate_corpus(0) | dict(enumerate(sparse_cluster, 10_000))
    assert collect_sorted_tuples(
        jaccard_join(documents(texts.items()), count_links=False)
    ) == [row[:3] for row in jaccard_rows(texts)]
    assert len(replica_counts) == 2 and sum(replica_counts) < 5 * 1_000


@pytest.mark.parametrize(("threshold", "width"), [(0.3, 1), (1.0, 2)])
def test_custom_thresholds_and_shingle_widths(documents, threshold, width):
    rng = random.Random(0)
    texts = dict(
        enumerate(
            " ".join(map(str, rng.choices(range(25), k=rng.randint(1, 12))))
            for _ in range(200)
        )
    )
    assert collect_sorted_tuples(
        jaccard_join(documents(texts.items()), threshold, width)
    ) == jaccard_rows(texts, threshold, width)


def test_links_sets_that_match_only_on_all_zero_blocks(documents):
    config = JaccardConfig(Fraction(3, 4), 1)
    word_pairs = ShingleSets(pa.array([f"w w{i}" for i in range(600)]), config)
    blocks = (word_pairs.hashed.values >> 32) * 65 >> 32
    same_block_words = [f"w{i}" for i in np.flatnonzero(blocks[::2] == blocks[1::2])]
    texts = {1: " ".join(same_block_words[:3]), 2: " ".join(same_block_words[:4])}
    assert (ShingleSets(pa.array(texts.values()), config).banded().spare < 0).sum() >= 2
    assert collect_sorted_tuples(
        jaccard_join(documents(texts.items()), shingle_words=1)
    ) == [(1, 3, 1, 1), (2, 4, 1, 1)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé \t\n\xa0\x1c", max_size=60), min_size=2, max_size=5),
    st.integers(1, 5),
)
def test_hamming_distance_never_exceeds_symmetric_difference(texts, width):
    shingle_sets = ShingleSets(pa.array(texts), JaccardConfig(Fraction(3, 4), width))
    expected = [build_shingles(text, width) for text in texts]
    sketches = shingle_sets.folded()
    assert (
        shingle_sets.hashed.sizes.tolist()
        == shingle_sets.exact.sizes.tolist()
        == list(map(len, expected))
    )
    for i, j in combinations(range(len(texts)), 2):
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(
            expected[i] ^ expected[j]
        )


def test_handles_edge_case_rows(documents):
    rng = random.Random(0)
    long_text = generate_prose(rng, 150_000)
    texts = {
        1: None,
        2: None,
        3: "",
        4: " \n\t",
        5: "One two",
        6: "one\vTWO ",
        7: "É",
        8: "é",
        9: "one\xa0two",
    }
    texts |= {
        10: long_text,
        11: apply_random_edits(rng, long_text, 3_000),
        12: long_text[: len(long_text) // 2],
        2**62: "É",
    }
    docs_df = documents([*texts.items(), (5, "One two"), (7, "é"), (None, "One two")])
    conflicting_df = docs_df.withColumns(
        {name: lit("x") for name in ("id", "content", "size", "component_id", "_rows")}
    )
    assert collect_sorted_tuples(jaccard_join(conflicting_df)) == jaccard_rows(texts)
    deduplicated_df = drop_near_duplicates(conflicting_df)
    assert deduplicated_df.columns == conflicting_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        12,
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(documents):
    assert jaccard_join(documents([])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents([]), 0)


def test_query_matches_reference_sql(compiled, samples):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{samples}/sf0.001/documents.parquet'"
        )
        expected = sorted(conn.execute(sql.NEAR_DUPLICATE_DOCUMENTS).fetchall())
    assert any(row[3] for row in expected)
    assert (
        collect_sorted_tuples(
            queries.near_duplicate_documents(compiled, samples / "sf0.001")
        )
        == expected
    )
