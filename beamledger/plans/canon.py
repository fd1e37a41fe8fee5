"""The vendor canon: canonical vendor names, with near-duplicates merged under one representative name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from beamledger.functions.names import KNOWN_VENDORS, match_key
from beamledger.operators.joins import lookup_join
from beamledger.operators.lineage import Measured, measure
from beamledger.operators.similarity_join import KeyIndex
from beamledger.plans.name_groups import SAME_NAME_THRESHOLD, group_names
from beamledger.sources.tables import create_numbered_table

MATCH_THRESHOLD = 93


class Canon:
    """Accepted names from the ``canon`` column plus the known vendors, grouped by similarity once on construction.

    With ``merge_score=None``, merging is disabled and every name is its own representative.
    """

    def __init__(
        self, accepted: DataFrame, merge_score: int | None = SAME_NAME_THRESHOLD
    ) -> None:
        known_vendors = create_numbered_table(
            accepted.sparkSession, KNOWN_VENDORS, "rule_no", "name"
        ).select("name")
        names = accepted.selectExpr("canon AS name").union(known_vendors).distinct()
        if merge_score is None:
            grouped_df = names.withColumn("key", match_key("name")).selectExpr(
                "*", "name AS leader", "name AS representative", "1L AS group_size"
            )
        else:
            grouped_df = group_names(names, merge_score)
        self.groups = measure(grouped_df)
        self._indexes: dict[int, KeyIndex] = {}

    @property
    def representatives(self) -> DataFrame:
        """The deduplicated canon: one ``canon`` name per group, with its match ``key``."""
        return self.groups.frame.where("name = representative").selectExpr(
            "name AS canon", "key"
        )

    def with_representative(self, df: DataFrame, input_column: str) -> DataFrame:
        """Add ``representative``, which is null unless ``input_column`` exactly matches an accepted name."""
        lookup = self.groups.view(
            lambda groups: groups.select(
                col("name").alias(input_column), "representative"
            )
        )
        return lookup_join(df, lookup, input_column)

    def represent(
        self, df: DataFrame, input_column: str, output_column: str
    ) -> DataFrame:
        """Set ``output_column`` to the representative of ``input_column``, falling back to the input value."""
        joined_df = self.with_representative(df, input_column)
        return joined_df.withColumn(
            output_column, coalesce("representative", input_column)
        ).drop("representative")

    def index(self, threshold: int = MATCH_THRESHOLD) -> KeyIndex:
        """Return the similarity index of the representatives, built lazily and cached per threshold."""
        if threshold not in self._indexes:
            self._indexes[threshold] = KeyIndex(
                self.groups.bound(self.representatives), threshold
            )
        return self._indexes[threshold]

    def best_matches(
        self, keys: Measured, threshold: int = MATCH_THRESHOLD
    ) -> Measured:
        """Return the best canon ``match`` for each distinct ``key``, omitting unmatched keys.

        A match is a struct of ``deficit`` (the negated score) and ``canon``, so taking the minimum selects the
        highest score and breaks ties by name.
        """
        pairs = self.index(threshold).pairs_with(
            keys.bound(keys.frame.select("key").distinct())
        )
        matches = pairs.groupBy("key").agg(
            expr("min(struct(-score AS deficit, other_canon AS canon)) AS match")
        )
        return keys.bound(matches, wider_by=self.groups.widest)
