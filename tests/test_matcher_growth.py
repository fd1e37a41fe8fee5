"""Tests for the learned matcher's candidate generation when many names share a token. All names are synthetic."""

import random
from string import ascii_lowercase

from beamledger.learning import vendor_matcher
from beamledger.sources.workspace import Workspace
from tests.odd_tables import TABLE_SCHEMAS, write_tables


def generate_stems(count):
    rng = random.Random(count)
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)]


def test_common_token_does_not_produce_cartesian_product(spark, tmp_path, monkeypatch):
    decisions = [
        (n, "vendor", f"Engineering, {stem}", f"{stem} Engineering AG")
        for n, stem in enumerate(generate_stems(400))
    ]
    tables = dict.fromkeys(TABLE_SCHEMAS, []) | {"cache_entries": decisions}
    pair_counts = []
    original_suggest = vendor_matcher.suggest

    def spy_suggest(pairs_df, matcher):
        pair_counts.append(pairs_df.count())
        return original_suggest(pairs_df, matcher)

    monkeypatch.setattr(vendor_matcher, "suggest", spy_suggest)
    suggestions = vendor_matcher.suggest_vendors(
        Workspace(spark, write_tables(tmp_path, tables))
    ).collect()
    assert len(suggestions) == 80 and all(
        row.suggestion == row.decided for row in suggestions
    )
    assert pair_counts[0] < 30 * len(decisions)


def test_linear_search_keeps_all_rare_ngram_pairs_and_covers_labels_without_rare_ngrams(
    spark,
):
    texts = [
        f"{stem}{suffix} Engineering"
        for stem in generate_stems(10)
        for suffix in ascii_lowercase[:12]
    ]
    labels_df = spark.createDataFrame(
        [(text,) for text in [*texts, "Engineering"]], "label string"
    )
    names_df = spark.createDataFrame([(text,) for text in texts], "name string")
    all_pairs, linear_pairs = (
        {
            (row.label, row.name): row
            for row in vendor_matcher.generate_candidate_pairs(
                labels_df, names_df, neighbours=n
            ).collect()
        }
        for n in (None, 1)
    )
    assert (
        len(all_pairs) == len(texts) ** 2 and linear_pairs.items() < all_pairs.items()
    )
    assert {
        (label, name) for label, name in all_pairs if label[:9] == name[:9]
    } <= linear_pairs.keys()
    assert any(label == "Engineering" for label, _ in linear_pairs)
