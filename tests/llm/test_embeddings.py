"""Tests for nearest-neighbour search and near-duplicate vector detection against brute-force references."""

import math
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from beamledger.llm import queries, vantage_trees
from beamledger.llm.cap_filters import ProductCode, link_embeddings, collision_rate
from beamledger.llm.vantage_trees import (
    VantageTree,
    build_index,
    compute_recall,
    search_index,
)
from tests.llm.brute_force import cosine_rows, nearest_rows
from tests.llm.prose import collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]
CONFLICTING_COLUMNS = ("id", "content", "part", "scope", "dimension", "score", "kept")


def units(rng, count, dimension):
    vectors = rng.normal(size=(count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def assert_same_neighbours(actual, expected):
    actual = collect_sorted_tuples(actual)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


@pytest.mark.parametrize("session", ["spark", "tight"])
def test_factor_one_is_exact_across_shards_and_blocks_with_ties_and_duplicates(
    request, session
):
    rng = np.random.default_rng(0)
    points = [
        *rng.integers(1, 5, (300, 3)),
        *[(1, 2, 3)] * 200,
        *rng.normal(size=(200, 8)) + 1e6,
        (1, 1),
        (2, 2),
    ]
    vectors = dict(
        zip(
            rng.permutation(len(points)).tolist(),
            ([float(value) for value in row] for row in points),
        )
    )
    df = request.getfixturevalue(session).createDataFrame(
        [(*row, 0) for row in vectors.items()], EMBEDDING_SCHEMA
    )
    index = build_index(df, shard_values=300, leaf_size=4)
    assert index.count() > 10
    assert_same_neighbours(
        search_index(index, df, factor=1, block_values=700),
        nearest_rows(vectors, vectors),
    )


def test_exact_search_prunes_most_regions_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_visit_regions = vantage_trees._visit_regions
    visit_counts = []

    def visit_regions_spy(index, queries_df, *args):
        visit_counts.append(queries_df.count())
        return original_visit_regions(index, queries_df, *args)

    monkeypatch.setattr(vantage_trees, "_visit_regions", visit_regions_spy)
    clusters = rng.normal(size=(60, 1, 16)) + rng.normal(size=(60, 40, 16)) / 20
    vectors = dict(enumerate(clusters.reshape(-1, 16).tolist()))
    df = spark.createDataFrame(vectors.items(), "vec_id long, embedding array<double>")
    index = build_index(df, shard_values=2_000)
    actual_df = search_index(index, df.where("vec_id % 24 = 0"), factor=1)
    assert_same_neighbours(actual_df, nearest_rows(vectors, range(0, 2_400, 24)))
    assert (
        index.where("region >= 0").select("region").distinct().count() == 16
        and sum(visit_counts) < 0.25 * 100 * 16
    )


def test_larger_factor_prunes_more_within_approximation_bound():
    rng = np.random.default_rng(0)
    tree = VantageTree.build(np.arange(4_000), rng.normal(size=(4_000, 8)), 32)
    query_vectors = rng.normal(size=(100, 8))
    exact_ids, exact_distances = tree.search(query_vectors, 10, 1)
    recalls = []
    for factor in (2, 10):
        ids, distances = tree.search(query_vectors, 10, factor)
        assert (distances <= factor * exact_distances).all()
        recalls.append(
            np.mean(
                [
                    np.isin(expected, actual).mean()
                    for expected, actual in zip(exact_ids, ids)
                ]
            )
        )
    assert recalls[0] >= 0.9 > recalls[1]


def test_saved_float32_index_is_exact_for_large_query_block(spark, tmp_path):
    vectors = dict(
        enumerate(
            np.random.default_rng(0)
            .normal(size=(70, 4_096))
            .astype(np.float32)
            .tolist()
        )
    )
    df = spark.createDataFrame(vectors.items(), "vec_id long, embedding array<float>")
    build_index(df, shard_values=100_000, leaf_size=4).write.parquet(
        f"{tmp_path}/index"
    )
    index = spark.read.parquet(f"{tmp_path}/index")
    assert (
        index.where("region >= 0").selectExpr("sum(length(points))").first()[0]
        == 70 * 4_096 * 4
    )
    assert_same_neighbours(
        search_index(index, df, factor=1), nearest_rows(vectors, vectors)
    )


def test_search_handles_edge_case_rows(spark):
    vectors = dict(
        enumerate([*INVALID_VECTORS, [1.0, 0.0], [0.0, 1.0], [3.0, 0.0], [5.0]])
    )
    rows = [
        (*row, None)
        for row in [
            *vectors.items(),
            (6, [1.0, 0.0]),
            (7, [9.0, 9.0]),
            (None, [1.0, 0.1]),
        ]
    ]
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    )
    index = build_index(df)
    assert_same_neighbours(search_index(index, df), nearest_rows(vectors, vectors))
    assert search_index(index, df.limit(0)).collect() == []
    assert search_index(build_index(df.limit(0)), df).collect() == []


def test_nearest_embeddings_query_reaches_90_percent_recall(spark, samples):
    table = pq.read_table(f"{samples}/sf0.1/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    actual_df = queries.nearest_embeddings(spark, samples / "sf0.1")
    assert (
        actual_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    expected = nearest_rows(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert actual_df.count() == len(expected)
    assert (
        compute_recall(actual_df, spark.createDataFrame(expected, actual_df.schema))
        >= 0.9
    )


def test_list_decoding_returns_exactly_the_codewords_within_spherical_cap():
    code = ProductCode(words=12)
    vectors = units(np.random.default_rng(0), 40, 100)
    filter_ids = code.decode(vectors)
    blocks = code.block_cosines(vectors, *code.parts(128))
    for row in range(len(vectors)):
        cosines = reduce(np.add.outer, [block[row] for block in blocks]).ravel()
        assert (
            filter_ids[row].tolist()
            == np.flatnonzero(cosines >= code.bounds(cosines.max(), 128)).tolist()
        )


@pytest.mark.parametrize("dimension", [3, 64, 300])
def test_collision_rate_is_high_at_threshold_and_low_for_dissimilar_pairs(dimension):
    rng = np.random.default_rng(0)
    vectors = units(rng, 1_000, dimension)
    base_filters, near_filters, far_filters = (
        ProductCode().decode(rotate_vectors(rng, vectors, cosine))
        for cosine in (1, 0.93, 0.2)
    )
    collision_rates = [
        np.mean(
            [np.isin(base_filters[row], filters[row]).any() for row in range(1_000)]
        )
        for filters in (near_filters, far_filters)
    ]
    assert collision_rates[0] >= 0.985 and collision_rates[1] <= 0.02


@pytest.mark.parametrize(
    ("count", "words"), [(0, 1_024), (50_000_000, 2_048), (4_000_000_000, 8_192)]
)
def test_codebook_scales_with_vector_count_and_preserves_recall(count, words):
    rng = np.random.default_rng(0)
    code = ProductCode().enlarged_for(count)
    vectors = units(rng, 1_000, 64)
    base_filters = code.decode(vectors)
    near_filters = code.decode(rotate_vectors(rng, vectors, 0.93))
    assert code.words == words
    assert (
        np.mean(
            [
                np.isin(base_filters[row], near_filters[row]).any()
                for row in range(1_000)
            ]
        )
        >= 0.99
    )


def generate_clustered_vectors(rng, count, dimension, cosine):
    """Generate unit vectors clustered around one direction, with pairwise similarity of about ``cosine``."""
    return rotate_vectors(
        rng, units(rng, 1, dimension).repeat(count, 0), math.sqrt(cosine)
    )


def compute_overlap_rate(left_filters, right_filters):
    return np.mean(
        [
            np.isin(left_filters[row], right_filters[row]).any()
            for row in range(len(left_filters))
        ]
    )


def test_collision_rate_matches_brute_force():
    filter_ids = ProductCode().decode(
        generate_clustered_vectors(np.random.default_rng(0), 60, 64, 0.7)
    )
    pairs = np.triu_indices(60, 1)
    collisions = [
        not set(filter_ids[i]).isdisjoint(filter_ids[j]) for i, j in zip(*pairs)
    ]
    assert 0 < collision_rate(filter_ids, *pairs) == np.mean(collisions) < 1


@pytest.mark.parametrize(("cosine", "dimension"), [(0.5, 64), (0.7, 64), (0.7, 300)])
def test_centering_reduces_collisions_for_clustered_vectors(cosine, dimension):
    rng = np.random.default_rng(0)
    code = ProductCode()
    sample, vectors = np.split(
        generate_clustered_vectors(rng, 856, dimension, cosine), [256]
    )
    (fitted_code, origin), pairs = code.fitted_to(sample, 0.93), np.triu_indices(
        len(vectors), 1
    )
    filter_ids = fitted_code.decode(vectors, origin)
    assert (
        collision_rate(filter_ids, *pairs)
        < 0.01
        < collision_rate(code.decode(vectors), *pairs)
    )
    assert (
        compute_overlap_rate(
            filter_ids, fitted_code.decode(rotate_vectors(rng, vectors, 0.93), origin)
        )
        >= 0.95
    )


def test_centering_preserves_recall_near_fitted_origin():
    rng = np.random.default_rng(0)
    code, origin = ProductCode().fitted_to(
        generate_clustered_vectors(rng, 256, 64, 0.7), 0.93
    )
    vectors = rotate_vectors(
        rng, np.tile(origin / np.linalg.norm(origin), (100, 1)), 0.99
    )
    assert (
        compute_overlap_rate(
            code.decode(vectors, origin),
            code.decode(rotate_vectors(rng, vectors, 0.93), origin),
        )
        >= 0.95
    )


def test_centering_is_skipped_for_isotropic_vectors_and_near_duplicates():
    rng = np.random.default_rng(0)
    isotropic = units(rng, 100, 64)
    near_duplicates = generate_clustered_vectors(rng, 150, 64, 0.99)
    for sample in (
        isotropic,
        near_duplicates,
        np.concatenate([isotropic, near_duplicates]),
        isotropic[:1],
    ):
        assert ProductCode().fitted_to(sample, 0.93) is None


@pytest.mark.parametrize("session", ["compiled", "tight"])
def test_linking_preserves_recall_for_labels_with_different_mean_directions(
    request, session
):
    rng, rows = np.random.default_rng(3), []
    for label, base_vectors in enumerate(
        [
            generate_clustered_vectors(rng, 70, 64, 0.7),
            generate_clustered_vectors(rng, 70, 48, 0.6),
            units(rng, 70, 64),
        ]
    ):
        points = np.concatenate(
            [
                base_vectors,
                3 * rotate_vectors(rng, base_vectors[:30], 0.94),
                rotate_vectors(rng, base_vectors[30:40], 0.9299),
            ]
        )
        rows += [
            (3 * i + label, point, label) for i, point in enumerate(points.tolist())
        ]
    df = request.getfixturevalue(session).createDataFrame(
        sorted(rows), EMBEDDING_SCHEMA
    )
    actual = collect_sorted_tuples(link_embeddings(df, within="label"))
    expected = cosine_rows(rows)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.95 * sum(row[1] for row in expected) > 0


@pytest.mark.parametrize("session", ["compiled", "tight"])
def test_links_and_components_match_brute_force(request, session):
    rng = np.random.default_rng(1)
    center = units(rng, 1, 32)
    base_vectors = units(rng, 40, 32)
    clusters = [
        rotate_vectors(rng, center.repeat(count, 0), cosine)
        for count, cosine in ((350, 0.995), (40, 0.97))
    ]
    chain = [
        (math.cos(step / 4), math.sin(step / 4), *[0.0] * 30) for step in range(12)
    ]
    above_threshold = rotate_vectors(rng, base_vectors, 0.96) * 7
    below_threshold = rotate_vectors(rng, base_vectors, 0.9299)
    points = np.concatenate(
        [
            *clusters,
            center.repeat(30, 0),
            base_vectors,
            above_threshold,
            below_threshold,
            chain,
        ]
    ).tolist()
    rows = [
        (vec_id, point, int(vec_id % 9 == 0))
        for vec_id, point in zip(rng.permutation(600).tolist(), points)
    ]
    df = request.getfixturevalue(session).createDataFrame(rows, EMBEDDING_SCHEMA)
    high_recall_code = ProductCode(blocks=2, words=32, filters=12, reach=0.7)
    assert collect_sorted_tuples(
        link_embeddings(df, within="label", code=high_recall_code)
    ) == cosine_rows(rows)


def test_default_product_code_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(2)
    base_vectors = units(rng, 100, 64)
    points = np.concatenate(
        [
            base_vectors,
            *(
                rotate_vectors(rng, base_vectors, cosine)
                for cosine in (0.9299, 0.931, 0.96)
            ),
        ]
    ).tolist()
    rows = [(vec_id, point, vec_id % 2) for vec_id, point in enumerate(points)]
    actual = collect_sorted_tuples(
        link_embeddings(spark.createDataFrame(rows, EMBEDDING_SCHEMA), within="label")
    )
    expected = cosine_rows(rows)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected)


def test_near_duplicate_embeddings_query_handles_edge_case_rows(spark, tmp_path):
    vectors = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [1.0, 0.0],
        [2.0, -0.0],
        [1.0, 0.1],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [(50, [1.0, 0.0], None), (51, [1.0, 0.0], None), (52, [1.0, 0.0], 2)]
    df = spark.createDataFrame(
        [*rows, rows[12], (None, [1.0, 0.0], 1)], EMBEDDING_SCHEMA
    )
    df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual_df = queries.near_duplicate_embeddings(spark, tmp_path)
    assert (
        actual_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_sorted_tuples(actual_df) == cosine_rows(rows)
    assert link_embeddings(df.limit(0)).collect() == []
