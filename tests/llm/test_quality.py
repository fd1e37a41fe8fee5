"""Test the quality classifier on held-out labels, and the effect of site-level priors on its scores."""

import random
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from beamledger.llm import queries
from beamledger.llm.quality import (
    TextClassifier,
    score_quality,
    extract_host_and_path,
    train_text_classifier,
)
from beamledger.llm.text_features import FEATURES
from tests.llm.prose import generate_prose, collect_sorted_tuples

ZERO_WEIGHT_CLASSIFIER = TextClassifier(np.zeros(len(FEATURES)), 0.0)
LABEL_SCHEMA = "doc_id long, quality int"


def score_pages(session, labeled_urls):
    """Score (url, label) pairs with a zero-weight text classifier, so only the site priors affect the result."""
    rows = [
        (doc_id, "words", *labeled_url)
        for doc_id, labeled_url in enumerate(labeled_urls)
    ]
    pages_df = session.createDataFrame(
        rows, "doc_id long, text string, url string, quality int"
    )
    return (
        score_quality(
            pages_df, ZERO_WEIGHT_CLASSIFIER, *extract_host_and_path("url"), pages_df
        )
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("session", ["spark", "tight"])
def test_large_sites_keep_observed_rate_and_small_sites_shrink_toward_prior(
    request, session
):
    rng = random.Random(0)
    true_rates = {
        f"h{host}.example/p{path}": (0.15, 0.85)[host % 2]
        for host in range(12)
        for path in range(3)
    }
    true_rates["h1.example/p0"] = 0.05
    labeled_urls = [
        (f"https://{site}/x", int(rng.random() < rate))
        for site, rate in true_rates.items()
        for _ in range(60)
    ]
    labeled_urls += [
        ("https://tiny.example/p0/x", 0),
        *[("https://hot.example/p0/x", 1)] * 700,
    ]
    query_sites = [
        "WWW.h3.example/p0",
        "h2.example/p0",
        "h1.example/p0",
        "h1.example/new",
        "tiny.example/p0",
        "x.example/a",
    ]
    rows = score_pages(
        request.getfixturevalue(session),
        [*((f"https://{site}/y", None) for site in query_sites), *labeled_urls],
    )
    good_host, bad_host, bad_path, new_path, small_host, unseen_host = rows[:6]

    assert good_host.score > 0.75 and bad_host.score < 0.25
    assert bad_path.score < 0.25 and bad_path.host_rate > 0.5
    assert new_path.score == new_path.path_rate == new_path.host_rate
    assert unseen_host.score == pytest.approx(
        np.mean([label for _, label in labeled_urls]), abs=0.01
    )
    assert 0.2 < small_host.score < unseen_host.score - 0.1


def compute_reference_rates(sites, labels):
    """Compute each document's leave-one-out host and path rates, with shrinkage estimated by nested ANOVA."""
    paths = defaultdict(list)
    hosts = defaultdict(list)
    n_docs = len(labels)
    mean = np.mean(labels)
    for site, label in zip(sites, labels):
        paths[site].append(label)
        hosts[site[0]].append(label)
    residual_variance = sum(len(group) * np.var(group) for group in paths.values()) / (
        n_docs - len(paths)
    )
    path_host_coef = sum(
        len(group) ** 2 / len(hosts[host]) for (host, _), group in paths.items()
    )
    path_total_coef, host_total_coef = (
        sum(len(group) ** 2 / n_docs for group in level.values())
        for level in (paths, hosts)
    )
    path_sum_squares = sum(
        len(group) * (np.mean(group) - np.mean(hosts[host])) ** 2
        for (host, _), group in paths.items()
    )
    host_sum_squares = sum(
        len(group) * (np.mean(group) - mean) ** 2 for group in hosts.values()
    )
    path_variance = (
        path_sum_squares - (len(paths) - len(hosts)) * residual_variance
    ) / (n_docs - path_host_coef)
    within_host_term = (len(hosts) - 1) * residual_variance + (
        path_host_coef - path_total_coef
    ) * path_variance
    host_variance = (host_sum_squares - within_host_term) / (n_docs - host_total_coef)
    corpus_rate = (sum(labels) + 0.5) / (n_docs + 1)

    def shrink_rate(group, label, prior, variance):
        prior_strength = max(corpus_rate * (1 - corpus_rate) / variance - 1, 1)
        return (sum(group) - label + prior_strength * prior) / (
            len(group) - 1 + prior_strength
        )

    host_rates = [
        shrink_rate(hosts[host], label, corpus_rate, host_variance)
        for (host, _), label in zip(sites, labels)
    ]
    return host_rates, [
        shrink_rate(paths[site], *label_and_prior, path_variance)
        for site, *label_and_prior in zip(sites, labels, host_rates)
    ]


def test_leave_one_out_rates_match_reference_and_beat_majority_baseline(spark):
    rng = random.Random(2)
    host_means = {f"h{host}.example": rng.betavariate(1.5, 1.5) for host in range(30)}
    true_rates = {
        (host, path): rng.betavariate(5 * mean, 5 - 5 * mean)
        for host, mean in host_means.items()
        for path in "abcd"
    }
    sites = rng.choices(list(true_rates), k=1_500)
    labels = [int(rng.random() < true_rates[site]) for site in sites]
    rows = score_pages(
        spark,
        [
            (f"https://{host}/{path}/x", label)
            for (host, path), label in zip(sites, labels)
        ],
    )
    host_rates, path_rates = compute_reference_rates(sites, labels)
    assert [row.host_rate for row in rows] == pytest.approx(host_rates, abs=1e-6)
    assert [row.path_rate for row in rows] == pytest.approx(path_rates, abs=1e-6)
    assert [row.score for row in rows] == pytest.approx(
        np.clip(path_rates, 0.001, 0.999), abs=1e-6
    )
    baseline_accuracy = max(np.mean(labels), 1 - np.mean(labels))
    assert (
        np.mean([row.keep == label for row, label in zip(rows, labels)])
        > baseline_accuracy + 0.1
    )


def test_rejects_good_documents_corrupted_into_gibberish(spark, samples):
    docs_df, labels_df = (
        spark.read.parquet(f"{samples}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    classifier = train_text_classifier(docs_df, labels_df.where("doc_id % 4 > 0"))
    rng = random.Random(0)
    good_texts = [
        row.text
        for row in docs_df.join(labels_df, "doc_id")
        .where("quality = 1 AND doc_id % 4 = 0")
        .collect()
    ]
    # Corrupt the texts by replacing every lowercase letter with a random one.
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text)
        for text in good_texts
    ]
    assert np.mean(classifier.evidence(pa.array(good_texts)).to_numpy() > 0) >= 0.9
    assert classifier.evidence(pa.array(gibberish)).to_numpy().max() < -7


def test_sites_differing_only_by_sampling_noise_get_corpus_rate(spark):
    rng = random.Random(1)
    rows = score_pages(
        spark,
        [
            (f"https://h{n % 40}.example/p{n % 3}/", int(rng.random() < 0.7))
            for n in range(2400)
        ],
    )
    assert all(abs(row.score - 0.7) < 0.1 for row in rows)


def test_handles_edge_case_rows(documents, spark):
    rng = random.Random(0)

    def generate_spam(n_words):
        return " ".join(
            f"{word.upper()}$$$" for word in generate_prose(rng, n_words).split()
        )

    training_rows = [
        (doc_id, generate_spam(60) if doc_id % 3 == 0 else generate_prose(rng, 60))
        for doc_id in range(100, 190)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in training_rows]
    labels += [(None, 0), (1, 1), (4, None), (4, 7), (999, 0)]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, generate_prose(rng, 60))] * 2,
        (5, "fine " + generate_spam(200_000)),
        (None, generate_spam(60)),
    ]
    conflicting_columns = dict.fromkeys(
        ("site", "evidence", "label", "good", "score", "features"), lit("x")
    )
    docs_df = documents([*training_rows, *edge_cases]).withColumns(conflicting_columns)
    labels = spark.createDataFrame(labels * 2, LABEL_SCHEMA)
    scored_df = score_quality(
        docs_df,
        train_text_classifier(docs_df, labels),
        col("source"),
        col("lang"),
        labels,
    )
    result_df = scored_df.where("doc_id < 100 OR doc_id IS NULL").selectExpr(
        "doc_id", "evidence IS NULL", "keep"
    )
    assert collect_sorted_tuples(result_df) == [
        (None, False, False),
        *[(doc_id, True, False) for doc_id in (1, 2, 3)],
        *[(4, False, True)] * 2,
        (5, False, False),
    ]


def test_documents_get_neutral_score_and_are_kept_without_labels(documents, spark):
    docs_df = documents([(1, "one"), (2, "two words")])
    classifier = train_text_classifier(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    site_columns = col("source"), col("lang")
    assert (
        collect_sorted_tuples(
            score_quality(docs_df, classifier, *site_columns).select("score", "keep")
        )
        == [(0.5, True)] * 2
    )
    assert score_quality(docs_df.limit(0), classifier, *site_columns).collect() == []


def test_query_is_accurate_on_held_out_labels(compiled, samples):
    labels_df = compiled.read.parquet(f"{samples}/sf0.01/labels.parquet")
    rows = (
        queries.document_quality(compiled, samples / "sf0.01")
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean([row.keep == quality for row in rows if row.quality == quality])
            >= 0.9
        )
