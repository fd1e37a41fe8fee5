"""Suggest vendors for unresolved labels using a model trained on cached label-to-vendor mappings.

Candidate pairs are generated by blocking on character n-grams and requiring a minimum overlap. For common n-grams,
such as those in "Engineering", a label is paired only with its sorted neighbourhood of names, so the pair count is
linear in the number of labels rather than O(labels * names). A regression tree then estimates each pair's match
probability from string similarity and formatting features: brackets, swapped words and legal forms.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, size

from beamledger.functions.names import light_key, match_key
from beamledger.jobs.cleaning import build_cleaner
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, materialize, measure, write_through
from beamledger.operators.ranking import first_row_per_group, with_running_totals
from beamledger.plans.vendors import count_labels
from beamledger.sources.workspace import Workspace

HOLDOUT_MODULUS = 5

# Minimum n-gram overlap between a label and a name, as a percentage of the smaller n-gram set.
MIN_OVERLAP = 40

# An n-gram is considered common if it occurs in more than this many names.
COMMON_NGRAM_THRESHOLD = 64

# Number of names to compare on each side of a label, in sort order, for a common n-gram.
NEIGHBOURS = 4

_NGRAMS = "array_distinct(regexp_extract_all(' ' || key || ' ', '(?=(.[^ ]{2}.)).', 1))"
_SUFFIX_LENGTH = 32
_MASK_WORDS = 4

# All features are small integers, so the tree's candidate splits are the same in every run.
_SHARED_NGRAMS = "size(array_intersect(label_form.grams, name_form.grams))"
_FEATURES = {
    "label_covered": f"int(10 * {_SHARED_NGRAMS} / size(label_form.grams))",
    "name_covered": f"int(10 * {_SHARED_NGRAMS} / size(name_form.grams))",
    "key_distance": "pmod(levenshtein(label_form.key, name_form.key, 6), 8)",
    "text_distance": "pmod(levenshtein(lower(label), lower(name), 6), 8)",
    "name_continues_label": "int(startswith(name, label))",
    "label_continues_name": "int(startswith(label, name))",
    "label_has_comma": "int(contains(label, ','))",
    "label_has_bracket": "int(contains(label, '('))",
    "name_has_bracket": "int(contains(name, '('))",
    "label_has_legal_form": "int(label_form.has_legal_form)",
    "name_has_legal_form": "int(name_form.has_legal_form)",
}


def generate_candidate_pairs(
    labels: DataFrame,
    names: DataFrame,
    min_overlap: int = MIN_OVERLAP,
    neighbours: int | None = None,
) -> DataFrame:
    """Return distinct (``label``, ``name``) candidate pairs and their features, excluding identical strings.

    A pair qualifies if either string shares at least ``min_overlap`` percent of its n-grams with the other. A single
    long shared word is enough, so the number of pairs is O(labels * names).

    Setting ``neighbours`` makes the search approximate and linear. Strings with a common n-gram are sorted by the
    suffix starting at that n-gram, and each label is paired with that many names on either side. All n-grams of every
    label and name are still searched, and every qualifying pair that shares an uncommon n-gram is still found.
    """
    labels = measure(_with_normalized_form(labels, "label"))
    names = measure(_with_normalized_form(names, "name"))
    pairs = _match_postings(
        _build_postings(labels, "label").union(_build_postings(names, "name")),
        min_overlap,
        neighbours,
    )
    return (
        lookup_join(
            lookup_join(pairs, labels, "label_id", "inner"),
            names,
            "name_id",
            "inner",
            count_in=pairs,
        )
        .where("label != name")
        .where(
            f"100 * {_SHARED_NGRAMS} >= {min_overlap} * least(size(label_form.grams), size(name_form.grams))"
        )
        .selectExpr(
            "label",
            "name",
            *[
                f"{expression} AS {feature}"
                for feature, expression in _FEATURES.items()
            ],
        )
    )


def train(pairs: DataFrame) -> DecisionTreeRegressionModel:
    """Fit the matcher on pairs from ``generate_candidate_pairs`` whose label has a ``decided`` name."""
    # Aggregate identical examples into weighted rows to keep the training set small.
    examples = pairs.groupBy(
        *_FEATURES, expr("double(name = decided) AS chosen")
    ).count()
    tree = DecisionTreeRegressor(
        labelCol="chosen", weightCol="count", maxDepth=8, minInstancesPerNode=2, seed=0
    )
    return tree.fit(_assemble_features(materialize(examples)))


def suggest(pairs: DataFrame, matcher: DecisionTreeRegressionModel) -> DataFrame:
    """Return the top-scoring candidate name for each label as ``suggestion``, with its ``confidence``."""
    order_by = [
        desc("prediction"),
        "key_distance",
        desc("label_covered"),
        "text_distance",
        "name",
    ]
    best_matches = first_row_per_group(
        matcher.transform(_assemble_features(pairs)), ["label"], order_by
    )
    return best_matches.selectExpr(
        "label", "name AS suggestion", "prediction AS confidence"
    )


def suggest_vendors(
    workspace: Workspace, neighbours: int | None = NEIGHBOURS
) -> DataFrame:
    """Suggest vendor names for unresolved labels ('open') and for a holdout set of cached mappings ('test').

    With ``neighbours=None``, all candidate pairs are scored, at O(labels * names) cost.
    """
    cache_entries = workspace.tables["cache_entries"].where("cache_name = 'vendor'")
    examples = (
        first_row_per_group(cache_entries, ["cache_key"], [desc("entry_seq")])
        .where("cache_key != cache_value")
        .selectExpr(
            f"if(entry_seq % {HOLDOUT_MODULUS} = 0, 'test', 'training') AS role",
            "cache_key AS label",
            "cache_value AS decided",
        )
    )
    resolved = build_cleaner(workspace).resolve_vendors(
        count_labels(workspace.tables["registry_raw"])
    )
    labels = materialize(
        examples.union(
            resolved.where("method = 'raw'").selectExpr("'open'", "label", "NULL")
        )
    )
    names = labels.selectExpr("decided AS name").dropna()
    pairs = write_through(
        generate_candidate_pairs(labels, names, neighbours=neighbours)
    )
    training_df = pairs.join(labels.where("role = 'training'"), "label")
    inference_df = labels.where("role != 'training'")
    if training_df.isEmpty():
        predictions = inference_df.selectExpr(
            "*", "string(NULL) AS suggestion", "double(NULL) AS confidence"
        )
    else:
        matcher = DecisionTreeRegressionModel.load(
            workspace.output("vendor_matcher").publish(train(training_df).save)
        )
        predictions = inference_df.join(suggest(pairs, matcher), "label", "left")
    suggestions = workspace.save(
        "vendor_suggestions",
        predictions.select("role", "label", "decided", "suggestion", "confidence"),
    )
    accuracy = suggestions.where("role = 'test'").selectExpr(
        "count(*) AS test_rows", "avg(int(suggestion <=> decided)) AS accuracy"
    )
    workspace.save("vendor_matcher_accuracy", accuracy)
    return suggestions


def _with_normalized_form(df: DataFrame, text: str) -> DataFrame:
    """Deduplicate the ``text`` column and add a hash ID and a struct of match key, n-grams and legal-form flag."""
    ngram_hashes = f"transform({_NGRAMS}, gram -> xxhash64(gram))"
    form_struct = f"struct(key, {ngram_hashes} AS grams, length(light) > length(key) AS has_legal_form)"
    keyed_df = (
        df.select(text)
        .distinct()
        .withColumns({"key": match_key(text), "light": light_key(text)})
    )
    return keyed_df.selectExpr(
        f"xxhash64({text}) AS {text}_id", text, f"{form_struct} AS {text}_form"
    )


def _build_postings(normalized: Measured, text: str) -> DataFrame:
    """Return one posting per string and n-gram, with a sort suffix and a bitmask of all the string's n-grams.

    The suffix (``sequel``) starts at the n-gram and wraps around, so keys with the same ending sort by their prefix.
    """
    bit_template = f"if(pmod(shiftright(gram, 6), {_MASK_WORDS}) = {{}}, shiftleft(1L, int(gram & 63)), 0L)"
    masks = {
        f"mask_{word}": expr(
            f"aggregate(grams, 0L, (bits, gram) -> bits | {bit_template.format(word)})"
        )
        for word in range(_MASK_WORDS)
    }
    suffix = f"substr(repeat(' ' || key, 2), instr(' ' || key || ' ', letters), {_SUFFIX_LENGTH}) AS sequel"
    return (
        normalized.spread()
        .selectExpr(f"{text}_id AS id", f"{text}_form.*")
        .withColumns({"size": size("grams"), **masks})
        .selectExpr("id", "key", "size", *masks, f"explode({_NGRAMS}) AS letters")
        .selectExpr(
            "xxhash64(letters) AS gram",
            suffix,
            f"{text == 'name'} AS is_name",
            "id",
            "size",
            *masks,
        )
    )


def _match_postings(
    postings: DataFrame, min_overlap: int, neighbours: int | None
) -> DataFrame:
    """Join postings on n-gram and return distinct (``label_id``, ``name_id``) pairs that may reach ``min_overlap``."""
    ranked = with_running_totals(
        postings, ["gram"], ["sequel", "is_name", "id"], F.col("is_name").cast("int")
    )
    ranked = write_through(ranked.where("total > 0").drop("sequel"))
    radius = (
        "total"
        if neighbours is None
        else f"if(total > {COMMON_NGRAM_THRESHOLD}, {neighbours}, total)"
    )
    masks = [f"mask_{word}" for word in range(_MASK_WORDS)]
    label_cols, name_cols = (
        [f"{col} AS {side}_{col}" for col in ("id", "size", *masks)]
        for side in ("label", "name")
    )
    # Bucket each n-gram's names by rank so that a label is only joined to nearby names.
    names = ranked.where("is_name").selectExpr(
        "gram", f"running DIV {COMMON_NGRAM_THRESHOLD} AS block", "running", *name_cols
    )
    bounds = [
        f"greatest(running - {radius} + 1, 1) AS low",
        f"least(running + {radius}, total) AS high",
    ]
    blocks = f"explode(sequence(low DIV {COMMON_NGRAM_THRESHOLD}, high DIV {COMMON_NGRAM_THRESHOLD})) AS block"
    labels = (
        ranked.where("NOT is_name")
        .selectExpr("gram", *bounds, *label_cols)
        .selectExpr("*", blocks)
    )

    def overlap_upper_bound(left: str, right: str) -> str:
        """Build a SQL upper bound on shared n-grams: each bit set only in ``left`` implies an unshared n-gram."""
        return " - ".join(
            [
                f"{left}_size",
                *(f"bit_count({left}_{mask} & ~{right}_{mask})" for mask in masks),
            ]
        )

    max_shared = f"least({overlap_upper_bound('label', 'name')}, {overlap_upper_bound('name', 'label')})"
    return materialize(
        lookup_join(labels, names, ["gram", "block"], "inner", fans_out=True)
        .where(
            f"running BETWEEN low AND high AND 100 * {max_shared} >= {min_overlap} * least(label_size, name_size)"
        )
        .select("label_id", "name_id")
        .distinct()
    )


def _assemble_features(pairs: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        pairs
    )
