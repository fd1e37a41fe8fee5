"""Document quality scoring with hierarchical empirical Bayes.

A text classifier estimates the likelihood ratio of a text under good versus bad documents. That evidence updates a
prior: the rate of good documents with the same host and path. Each path's rate is shrunk towards its host's rate, and
each host's towards the corpus rate, with more shrinkage for smaller groups. The prior strengths are estimated from
the variance between hosts and between paths within a host.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    when,
    xxhash64,
)

from beamledger.llm.batches import Ragged, limit_arrow_batches
from beamledger.llm.frames import is_sample_candidate, stage_dataframe
from beamledger.llm.gram_models import NgramModel, train_ngram_model
from beamledger.llm.text_features import FEATURES, extract_text_features
from beamledger.operators.joins import lookup_join

# Prior strength is a pseudo-count of at least one document. The maximum applies when groups differ only by chance.
_MAX_PRIOR_STRENGTH = 1e6

# Clip site rates away from 0 and 1 so that text evidence can always override the prior.
_MIN_RATE = 0.001

# The assumed fraction of bad texts that are noise unlike any labelled text, and the cap on the resulting evidence.
_NOISE_FRACTION = 0.01
_MAX_NOISE_EVIDENCE = 50


@dataclass(frozen=True)
class TextClassifier:
    """A linear model of the good/bad log likelihood ratio, using features from ``extract_text_features`` and ``grams``.

    Labels cannot cover every kind of noise. A text whose characters are more likely under a random model than under
    the good documents is therefore treated as bad, regardless of the linear score.
    """

    weights: np.ndarray
    offset: float
    grams: NgramModel | None = None

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return the log likelihood ratio of each text, or null if it has no words."""
        features = extract_text_features(texts)
        llr_vs_noise = np.inf
        if self.grams:
            ngram_features, llr_vs_noise = self.grams.judge(texts)
            features = np.hstack([features, ngram_features])
        linear_llr = (features * self.weights).sum(axis=1) + self.offset
        llr = -np.logaddexp(
            -linear_llr,
            np.minimum(math.log(_NOISE_FRACTION) - llr_vs_noise, _MAX_NOISE_EVIDENCE),
        )
        return pa.array(llr, mask=features[:, FEATURES.index("log_words")] == 0)


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first directory, or nulls if it cannot be parsed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


def train_text_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    l2_penalty: float = 1.0,
) -> TextClassifier:
    """Fit a logistic regression to ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``documents`` (``doc_id``, ``text``).

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. Half are used to estimate
    word and byte n-gram frequencies and the other half to fit the weights, which avoids leakage from the n-gram model.
    Unless the second half contains both classes, the classifier gives zero evidence for every text with words.
    """
    limit_arrow_batches(documents.sparkSession)

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        vectors = np.hstack([extract_text_features(texts), ngram_model.judge(texts)[0]])
        return Ragged.from_sizes(
            vectors.ravel(), [vectors.shape[1]] * len(texts)
        ).to_arrow()

    sort_keys = [xxhash64("doc_id"), "doc_id"]
    matched_labels = stage_dataframe(
        _average_labels(labels).join(
            documents.select("doc_id").distinct(), "doc_id", "semi"
        )
    )
    candidates = matched_labels.frame.where(
        is_sample_candidate(sort_keys[0], max_examples, lit(matched_labels.rows))
    )
    sampled_labels = broadcast(candidates.orderBy(*sort_keys).limit(max_examples))
    examples = documents.selectExpr("doc_id", "string(text) AS text").join(
        sampled_labels, "doc_id"
    )
    ngram_model = train_ngram_model(examples.where(sort_keys[0] % 2 == 0))
    featurized = examples.where(sort_keys[0] % 2 != 0).select(
        "doc_id", "label", featurize("text").alias("features")
    )
    train_rows = (
        featurized.orderBy(*sort_keys, "features").limit(max_examples).collect()
    )
    y = np.array([row.label for row in train_rows])
    if not 0 < y.sum() < len(y):
        return TextClassifier(np.zeros(len(FEATURES)), 0.0)
    features = np.array([row.features for row in train_rows])
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3)
    *coefficients, intercept = _fit_logistic_regression(
        (features - mean) / scale, y, l2_penalty
    )
    weights = np.array(coefficients) / scale
    return TextClassifier(
        weights,
        intercept - mean @ weights - math.log(y.sum() / (1 - y).sum()),
        ngram_model,
    )


def score_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Score each row of ``documents`` (``doc_id``, ``text``), using ``host`` and ``path`` to identify its site.

    The output columns are ``doc_id``, ``host``, ``path``, ``evidence`` (the text's log likelihood ratio), ``host_rate``
    and ``path_rate`` (posterior rates of good documents), ``score`` (the probability that the document is good) and
    ``keep`` (``score >= 0.5``). Each document contributes its label to its site, or its text-based prediction if
    unlabelled. Its own two rates are computed leave-one-out to avoid double counting.

    Null texts and texts without words get null evidence and score 0, and do not contribute to any site. A null host
    or path forms its own group. Labels other than 0 and 1 are ignored, and multiple labels per document are averaged.
    Duplicate rows and rows with a null id are scored and counted as usual. Texts are never truncated, extra columns
    are ignored, and empty input returns no rows.
    """
    limit_arrow_batches(documents.sparkSession)

    @arrow_udf("double")
    def compute_evidence(texts: pa.Array) -> pa.Array:
        return classifier.evidence(texts)

    site = struct(host.cast("string").alias("host"), path.cast("string").alias("path"))
    df = documents.select(
        "doc_id",
        site.alias("site"),
        compute_evidence(col("text").cast("string")).alias("evidence"),
    )
    if labels is None:
        df = stage_dataframe(df.withColumn("label", lit(None).cast("double"))).frame
    else:
        df = stage_dataframe(
            lookup_join(
                df,
                stage_dataframe(_average_labels(labels)),
                "doc_id",
                count_in=documents,
            )
        ).frame
    labelled_rate = df.agg(
        expr("(coalesce(sum(label), 0) + 1) / (count(label) + 2)")
    ).first()[0]
    soft_label = when(
        col("evidence").isNotNull(), coalesce("label", _posterior(lit(labelled_rate)))
    )
    df = df.withColumn("good", soft_label)

    path_stats = stage_dataframe(
        df.groupBy("site")
        .agg(
            count("good").alias("path_size"),
            expr("coalesce(sum(good), 0) AS path_good"),
        )
        .withColumn("domain", struct("site.host"))
    ).frame
    host_stats = stage_dataframe(
        path_stats.groupBy("domain").agg(
            F.sum("path_size").alias("host_size"), F.sum("path_good").alias("host_good")
        )
    )
    site_stats = stage_dataframe(
        lookup_join(path_stats, host_stats, "domain").drop("domain")
    )
    corpus_rate, host_strength, path_strength = _estimate_hyperparameters(
        df, site_stats.frame
    )

    def shrink_rate(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_sum = col(f"{level}_good") - coalesce("good", lit(0.0))
        leave_one_out_count = col(f"{level}_size") - col("good").isNotNull().cast("int")
        return (leave_one_out_sum + strength * prior) / (leave_one_out_count + strength)

    return (
        lookup_join(df, site_stats, "site", spread_by=["doc_id"])
        .withColumn("host_rate", shrink_rate("host", lit(corpus_rate), host_strength))
        .withColumn("path_rate", shrink_rate("path", col("host_rate"), path_strength))
        .withColumn("score", coalesce(_posterior(col("path_rate")), lit(0.0)))
        .select(
            "doc_id",
            "site.*",
            *(
                F.round(name, 6).alias(name)
                for name in ("evidence", "host_rate", "path_rate", "score")
            ),
        )
        .withColumn("keep", col("score") >= 0.5)
    )


def _average_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND double(quality) IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(expr("avg(double(quality)) AS label"))


def _posterior(prior: Column) -> Column:
    """Return the posterior probability that a document is good, given a prior and its ``evidence``."""
    prior = least(greatest(prior, lit(_MIN_RATE)), lit(1 - _MIN_RATE))
    return 1 / (1 + (1 - prior) / prior * exp(-col("evidence")))


def _estimate_hyperparameters(
    df: DataFrame, site_stats: DataFrame
) -> tuple[float, float, float]:
    """Estimate the corpus rate of good documents and the host and path prior strengths.

    A nested ANOVA estimates the variance of the true rates between hosts and between paths within a host.
    A beta prior with mean ``m`` and that variance has a pseudo-count of ``m (1 - m) / variance - 1`` documents.
    """
    n_docs, n_good, sum_squares = df.selectExpr(
        "count(good)", "sum(good)", "sum(good * good)"
    ).first()
    if not n_docs:
        return 0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH
    sums = (
        site_stats.where("path_size > 0")
        .selectExpr(
            "count(*) AS paths",
            "round(sum(path_size / host_size)) AS hosts",
            "sum(path_good * path_good / path_size) AS path_squares",
            "sum(path_good * host_good / host_size) AS host_squares",
            "sum(path_size / host_size * path_size) AS paths_in_hosts",
            f"sum(path_size / {n_docs} * path_size) AS paths_in_all",
            f"sum(path_size / {n_docs} * host_size) AS hosts_in_all",
        )
        .first()
    )
    rate = (n_good + 0.5) / (n_docs + 1)

    def estimate_variance(excess: float, weight: float) -> float:
        return max(excess, 0.0) / weight if weight > 1e-9 * n_docs else 0.0

    def to_prior_strength(variance: float) -> float:
        return (
            min(max(rate * (1 - rate) / variance - 1, 1.0), _MAX_PRIOR_STRENGTH)
            if variance
            else _MAX_PRIOR_STRENGTH
        )

    residual_var = (
        estimate_variance(sum_squares - sums.path_squares, n_docs - sums.paths)
        if n_docs > sums.paths
        else rate * (1 - rate)
    )
    path_var = estimate_variance(
        sums.path_squares
        - sums.host_squares
        - (sums.paths - sums.hosts) * residual_var,
        n_docs - sums.paths_in_hosts,
    )
    explained = (sums.hosts - 1) * residual_var + (
        sums.paths_in_hosts - sums.paths_in_all
    ) * path_var
    host_var = estimate_variance(
        sums.host_squares - n_good * n_good / n_docs - explained,
        n_docs - sums.hosts_in_all,
    )
    return rate, to_prior_strength(host_var), to_prior_strength(path_var)


def _fit_logistic_regression(
    features: np.ndarray, y: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method. Return the coefficients, then the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (y - probs) - l2_penalty * weights)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
