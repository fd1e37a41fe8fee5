"""Test the generic operators on random and skewed data, covering their small-input and large-input code paths."""

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from beamledger.functions.names import match_key
from beamledger.operators.claims import AVOIDS, NEEDS, TAKES, resolve_claims
from beamledger.operators.graphs import find_chain_ends, connected_components
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import collect_bounded, measure
from beamledger.operators.ranking import (
    exact_quantiles,
    with_row_number,
    with_running_totals,
    top_k,
    with_lag,
)
from beamledger.operators.similarity_join import (
    KeyIndex,
    self_join_similar_keys,
    join_similar_keys,
)
from beamledger.plans.vendors import count_labels
from beamledger.queries.vendors import vendor_similar_pairs
from beamledger.session import BROADCAST_BYTES, TASK_BYTES, TASK_ROWS, clone_session
from beamledger.sources.tables import Tables
from tests.brute_force.names import resolve_chain, key_score
from tests.odd_tables import write_tables

SIXTEEN_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.enabled": False,
}


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def generate_skewed_rows(num_rows):
    rng = random.Random(num_rows)
    return [
        (rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(20)}"]), i)
        for i in range(num_rows)
    ]


def generate_edited_texts(rng, length, alphabet, max_edits):
    """Generate a random string and variants with insertions, deletions or both, up to ``max_edits + 1`` edits."""
    base_chars = rng.choices(alphabet, k=length)
    texts = {"".join(base_chars)}
    for num_edits, delete_prob in product(
        {1, max_edits // 2, max_edits - 1, max_edits, max_edits + 1}, (0, 0.5, 1)
    ):
        chars = list(base_chars)
        for _ in range(num_edits):
            if chars and rng.random() < delete_prob:
                del chars[rng.randrange(len(chars))]
            else:
                chars.insert(rng.randint(0, len(chars)), rng.choice(alphabet))
        texts.add("".join(chars))
    return sorted(texts)


def test_measure_counts_rows_and_bytes(spark):
    measured = measure(
        spark.createDataFrame(
            [("x" * 1000, [1]), (None, None)], "text string, numbers array<int>"
        )
    )
    assert measured.rows == 2
    assert 1000 < measured.widest < measured.size < 1300
    assert measure(measured.frame.limit(0)).size == 0


def test_measure_recounts_only_when_upper_bound_is_too_loose(spark, cramped):
    for session, expected_rows in ((spark, 100), (cramped, 10)):
        measured = measure(session.range(100))
        assert (
            measure(measured.bound(measured.frame.where("id < 10"))).rows
            == expected_rows
        )


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(either, how):
    df = either.createDataFrame(generate_skewed_rows(400), "key string, number int")
    lookup_df = either.createDataFrame(
        [("hot", 1), ("hot", 2), ("k3", 3), (None, 4), ("unused", 5)],
        "key string, v int",
    )
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(cramped):
    settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    session = clone_session(cramped, settings)
    df = session.range(0, 3200, 1, 16).selectExpr("id DIV 3200 AS key")
    joined_df = lookup_join(df, session.range(5).selectExpr("id AS key"), "key")
    partition_sizes = count_rows_per_partition(joined_df)
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) <= 3200 / 4


@pytest.mark.parametrize(
    ("broadcast_bytes", "fans_out"), [(0, False), (100, False), (1_000_000, True)]
)
def test_lookup_join_redistributes_hot_key_from_single_partition(
    spark, broadcast_bytes, fans_out
):
    session = clone_session(
        spark,
        {
            **SIXTEEN_PARTITION_SETTINGS,
            BROADCAST_BYTES: broadcast_bytes,
            TASK_ROWS: 100,
        },
    )
    df = session.range(0, 3200, 1, 1).selectExpr("id DIV 3200 AS key", "id")
    partition_sizes = count_rows_per_partition(
        lookup_join(
            df, session.range(50).selectExpr("id AS key"), "key", fans_out=fans_out
        )
    )
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) <= 3200 / 4


def test_lookup_join_salts_least_skewed_keys_regardless_of_hot_key_count(compiled):
    session = clone_session(
        compiled,
        {**SIXTEEN_PARTITION_SETTINGS, BROADCAST_BYTES: 4_000_000, TASK_ROWS: 1},
    )
    df = session.range(0, 302_000, 1, 4).selectExpr("id % 101000 AS key", "id")
    joined_df = lookup_join(
        df, session.range(101_000).selectExpr("id AS key", "'too wide' AS value"), "key"
    )
    key_partitions_df = (
        joined_df.select("key", spark_partition_id()).where("key >= 100000").distinct()
    )
    assert key_partitions_df.count() > 1_300


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000_000])
def test_vendor_similar_pairs_spreads_hot_key_pairs_across_partitions(
    spark, tmp_path, broadcast_bytes
):
    session = clone_session(
        spark,
        {
            **SIXTEEN_PARTITION_SETTINGS,
            BROADCAST_BYTES: broadcast_bytes,
            TASK_ROWS: 100,
        },
    )
    machines = [
        (number, None, None, None, f"Delorin ({number})") for number in range(2000)
    ]
    partition_sizes = count_rows_per_partition(
        vendor_similar_pairs(
            session, write_tables(tmp_path, {"registry_raw": machines})
        )
    )
    assert sum(partition_sizes) == 2000 * 1999 / 2
    assert max(partition_sizes) <= sum(partition_sizes) / 3


def test_row_number_splits_wide_rows_across_partitions_despite_low_row_count(spark):
    session = clone_session(spark, {**SIXTEEN_PARTITION_SETTINGS, TASK_BYTES: 50_000})
    ranked_df = with_row_number(
        session.range(100).withColumn("page", expr("repeat('x', 10000)")), [], ["id"]
    )
    assert max(count_rows_per_partition(ranked_df.where("rank > 0"))) <= 30
    assert ranked_df.where("rank = id + 1").count() == 100


def test_row_number_running_totals_and_lag(either):
    rows = generate_skewed_rows(300)
    df = either.createDataFrame(rows, "key string, number int")
    groups = defaultdict(list)
    for key, number in reversed(rows):
        groups[key].append(number)
    positions = [
        (key, numbers, index)
        for key, numbers in groups.items()
        for index in range(len(numbers))
    ]
    order_by = [desc("number")]

    def build_expected(window_fn):
        return sorted(
            (
                (key, numbers[index], *window_fn(numbers, index))
                for key, numbers, index in positions
            ),
            key=repr,
        )

    assert collect_sorted_tuples(
        with_row_number(df, ["key"], order_by)
    ) == build_expected(lambda _, index: [index + 1])
    assert collect_sorted_tuples(
        with_running_totals(df, ["key"], order_by, "number")
    ) == build_expected(lambda n, i: [sum(n[: i + 1]), sum(n)])
    assert [
        row.rank
        for row in with_row_number(df, [], ["number"]).orderBy("number").collect()
    ] == list(range(1, 301))
    lagged_df = with_lag(df, ["key"], order_by, "number", "before").select(
        "key", "number", "before"
    )
    assert collect_sorted_tuples(lagged_df) == build_expected(
        lambda numbers, index: [numbers[index - 1] if index else None]
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k(spark, k):
    df = spark.range(4000).selectExpr("id % 2 AS key", "id")
    expected = [(number % 2, number, number // 2 + 1) for number in range(2 * k)]
    assert collect_sorted_tuples(top_k(df, ["key"], ["id"], k)) == sorted(
        expected, key=repr
    )


def test_top_k_limits_groups_before_shuffle(spark, capsys):
    top_k(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 3
    ).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_exact_quantiles(either):
    rng = random.Random(0)
    values = {
        "many": [rng.randrange(150) / 7 for _ in range(500)],
        "one": [4.0],
        "two": [9.6, 9.7],
    }
    df = either.createDataFrame(
        [(key, v) for key in values for v in values[key]], "key string, value double"
    )
    probabilities = {"least": 0, "low": 0.1, "median": 0.5, "high": 0.99, "greatest": 1}
    rows = exact_quantiles(
        df.groupBy("key", "value").count(), ["key"], "value", "count", probabilities
    ).collect()
    assert len(rows) == len(values)
    for key, total, *quantiles in rows:
        assert total == len(values[key])
        assert quantiles == pytest.approx(
            np.quantile(values[key], list(probabilities.values())), rel=1e-12
        )


@pytest.mark.parametrize("threshold", [70, 85, 90, 93, 95, 99, 100])
def test_similarity_join_finds_all_pairs_near_max_edit_distance(spark, threshold):
    rng = random.Random(threshold)
    families = [
        generate_edited_texts(
            rng, length, alphabet, length * 2 * (100 - threshold) // threshold
        )
        for length in (1, 6, 13, 20, 23, 33, 46, 47, 53, 67, 90)
        for alphabet in ("ab", "abcdefghijklmnopqrstuvwxyz 0", "жэ医𝒳é_ n")
    ]
    rows = [(family, key) for family, keys in enumerate(families) for key in keys]
    matches_df = self_join_similar_keys(
        spark.createDataFrame(rows, "family int, key string"), threshold, ["family"]
    )
    pairs = [
        (family, *pair)
        for family, keys in enumerate(families)
        for pair in combinations(keys, 2)
    ]
    expected = [
        (family, a, b, key_score(a, b))
        for family, a, b in pairs
        if key_score(a, b) >= threshold
    ]
    assert (
        sorted(
            (r.family, *sorted([r.key, r.other_key]), r.score)
            for r in matches_df.collect()
        )
        == expected
    )


def test_similarity_join_finds_all_pairs_for_long_keys(spark):
    rng = random.Random(0)
    families = [
        generate_edited_texts(rng, length, "aeioubdgklmnprst ", length * 2 // 19)
        for length in range(70, 190, 10)
    ]
    base_key = "".join(rng.choices("abc", k=80))
    families.append(
        [
            base_key,
            base_key[7:],
            base_key[:-7],
            "x" * 8 + base_key,
            "xxxx" + base_key[:-4],
        ]
    )
    keys_df = spark.createDataFrame(
        [(key,) for family in families for key in family], "key string"
    )
    actual = [
        (*sorted([r.key, r.other_key]), r.score)
        for r in self_join_similar_keys(keys_df, 95).collect()
    ]
    scored_pairs = [
        (a, b, key_score(a, b))
        for family in families
        for a, b in combinations(sorted(family), 2)
    ]
    assert sum(95 <= pair[2] < 96 for pair in scored_pairs) > 100
    assert sorted(actual) == sorted(pair for pair in scored_pairs if pair[2] >= 95)


def test_key_index_prunes_most_candidate_pairs_at_low_threshold(spark, samples):
    tables = Tables(spark, samples / "sf0.1")
    label_keys = measure(
        count_labels(tables["registry_raw"])
        .select(match_key("label").alias("key"))
        .distinct()
    )
    canonical_keys = measure(
        tables["vendor_canon"].select(match_key("canon").alias("key")).distinct()
    )
    assert (
        KeyIndex(canonical_keys, 85).count_candidates(label_keys)
        < 0.05 * label_keys.rows * canonical_keys.rows
    )


def test_similarity_join_of_two_tables(either):
    rng = random.Random(0)
    keys = sorted(
        {
            key
            for n in (3, 22, 45, 120)
            for key in generate_edited_texts(rng, n, "abcdefgh 医", n // 7)
        }
        | {""}
    )
    left, right = keys[::2] + keys[1::6], keys[1::2]
    dfs = [
        either.createDataFrame([(key,) for key in side], "key string")
        for side in (left, right)
    ]
    expected = [
        (a, b, key_score(a, b)) for a in left for b in right if key_score(a, b) >= 93
    ]
    assert collect_sorted_tuples(join_similar_keys(*dfs, 93)) == sorted(
        expected, key=repr
    )


def test_similarity_join_rejects_unsupported_threshold(spark):
    with pytest.raises(ValueError, match="between 70 and 100"):
        self_join_similar_keys(spark.createDataFrame([("a",)], "key string"), 50)


def test_resolve_claims_matches_sequential_processing(either):
    rng = random.Random(0)
    sizes = {AVOIDS: [0, 1, 2], NEEDS: [0, 0, 1], TAKES: [1, 2]}
    claims = [
        {
            kind: {f"t{rng.randrange(60)}" for _ in range(rng.choice(sizes[kind]))}
            for kind in sizes
        }
        for _ in range(70)
    ]
    claims += [
        {AVOIDS: {f"link{number - 1}"}, NEEDS: set(), TAKES: {f"link{number}"}}
        for number in range(70)
    ]
    acquired_tokens, expected = set(), []
    for seq, claim in enumerate(claims):
        if not claim[AVOIDS] & acquired_tokens and claim[NEEDS] <= acquired_tokens:
            acquired_tokens |= claim[TAKES]
            expected.append(seq)
    rows = [
        ([f"{seq:03d}"], kind, token)
        for seq, claim in enumerate(claims)
        for kind in claim
        for token in claim[kind]
    ]
    granted = resolve_claims(
        either.createDataFrame(rows, "turn array<string>, kind string, token string")
    )
    assert sorted(int(row.turn[0]) for row in granted.frame.collect()) == expected


def test_find_chain_ends_handles_long_chains_and_cycles(either):
    edges = {f"n{number}": f"n{number + 1}" for number in range(70)}
    edges |= {f"c{number}": f"c{(number + 1) % 4}" for number in range(4)} | {
        "into": "c0",
        "self": "self",
        "s": "self",
    }
    edges |= {f"fan{number}": "n3" for number in range(100)}
    chain_ends_df = find_chain_ends(
        either.createDataFrame(list(edges.items()), "node string, target string")
    )
    assert collect_sorted_tuples(chain_ends_df) == sorted(
        ((node, *resolve_chain(edges, node)) for node in edges), key=repr
    )


def test_connected_components(either):
    nodes = [f"n{number:03d}" for number in random.Random(0).sample(range(300), 300)]
    path = nodes[:200]
    star = nodes[200:280]
    paired = nodes[280:]
    edges = [
        *zip(path, path[1:]),
        *[(star[0], leaf) for leaf in star[1:]],
        *zip(paired[::2], paired[1::2]),
    ]
    components = [path, star, *zip(paired[::2], paired[1::2])]
    components_df = connected_components(
        either.createDataFrame(edges, "node string, other string")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(component)) for component in components for node in component
    )
