"""Registry cleaning: field normalization and country and vendor name resolution."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from beamledger.functions.names import clean_name
from beamledger.functions.numbers import extract_max_number
from beamledger.functions.text import quoted_name, stated_value, strip
from beamledger.operators.joins import counted_lookup_join, lookup_join
from beamledger.operators.lineage import (
    Measured,
    prevent_inlining,
    materialize,
    measure,
)
from beamledger.plans import countries, vendors
from beamledger.plans.canon import MATCH_THRESHOLD, Canon
from beamledger.plans.decisions import extract_new_decisions, build_resolver_requests
from beamledger.plans.name_groups import SAME_NAME_THRESHOLD
from beamledger.plans.replies import get_latest_answers
from beamledger.schemas import FIELDS
from beamledger.services import Services
from beamledger.session import run_concurrently

CLEAN_COLUMNS = (
    "country",
    "country_iso3",
    "city",
    "facility",
    "manufacturer",
    "manufacturer_raw",
    "model",
    "proton_energy",
    "energy_num",
)
CLEAN_SCHEMA = ", ".join(
    f"{name} {'double' if name == 'energy_num' else 'string'}" for name in CLEAN_COLUMNS
)


def normalize(registry: DataFrame) -> DataFrame:
    """Trim the six registry fields, replace placeholders with null, and add ``energy_num``, the energy in MeV."""
    with_energy_df = registry.withColumn(
        "energy_num", extract_max_number("proton_energy")
    )
    return with_energy_df.withColumns({field: stated_value(field) for field in FIELDS})


@dataclass(frozen=True)
class VendorColumns:
    """Input and output column settings for vendor resolution.

    The resolved vendor is written to ``output``, or to ``source`` if ``overwrite`` is set. When overwriting,
    ``backup`` preserves the raw value in ``<source>_raw``, unless that column already exists.
    """

    source: str = "manufacturer"
    output: str = "manufacturer_clean"
    overwrite: bool = False
    backup: bool = True


def with_extended_canon_vendors(
    df: DataFrame, mapping: DataFrame, columns: VendorColumns = VendorColumns()
) -> DataFrame:
    """Add the resolved vendor, ``vendor_method`` and ``new_vendor`` from a mapping produced by ``extend_canon``.

    A vendor is new if it was added to the canon during that run, regardless of which label added it.
    """
    new_vendors = mapping.where("added").selectExpr("vendor", "true AS new_vendor")
    label_lookup = lookup_join(mapping, new_vendors, "vendor").selectExpr(
        "label AS _label", "struct(vendor, method, new_vendor) AS _found"
    )
    labelled_df = df.withColumn(
        "_label", prevent_inlining(clean_name(stated_value(columns.source)))
    )
    output_columns = {
        columns.source if columns.overwrite else columns.output: coalesce(
            "_found.vendor", "_label"
        )
    }
    if (
        columns.overwrite
        and columns.backup
        and f"{columns.source}_raw" not in df.columns
    ):
        output_columns[f"{columns.source}_raw"] = col(columns.source)
    output_columns |= {
        "vendor_method": col("_found.method"),
        "new_vendor": expr("_found.new_vendor IS TRUE"),
    }
    joined_df = lookup_join(
        labelled_df, label_lookup, "_label", spread_by=_row_id_columns(df)
    )
    return joined_df.withColumns(output_columns).drop("_label", "_found")


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned ``rows`` and the new resolution ``decisions`` to persist."""

    rows: DataFrame
    decisions: DataFrame


@dataclass(eq=False)
class Cleaner:
    """Cleans registries against one country list, canon and set of stored decisions.

    Names are resolved once per distinct spelling and joined back, so the cost of matching does not grow with
    the number of rows. If a ``resolver`` is set, it is queried once per distinct value that remains unresolved.
    """

    country_names: DataFrame
    accepted_names: DataFrame
    decisions: DataFrame
    resolver: Services | None = None
    match_score: int = MATCH_THRESHOLD
    merge_score: int | None = SAME_NAME_THRESHOLD

    @cached_property
    def country_list(self) -> countries.CountryList:
        """The country list, loaded on first use."""
        return countries.CountryList(self.country_names)

    @cached_property
    def canon(self) -> Canon:
        """The vendor canon, built on first use."""
        return Canon(self.accepted_names, self.merge_score)

    def resolve_countries(self, spellings: DataFrame) -> DataFrame:
        """Resolve countries for a DataFrame with ``country_raw`` and ``machines`` columns."""
        resolved_df = countries.resolve_countries(
            spellings, self.country_list, self.decisions
        )
        if self.resolver is None:
            return resolved_df
        resolved_df = materialize(resolved_df)
        replies = self.resolver.ask(
            "country", build_resolver_requests(resolved_df, "country")
        )
        return countries.apply_answers(
            resolved_df, get_latest_answers(replies, "lookup"), self.country_list
        )

    def resolve_vendors(self, labels: DataFrame | Measured) -> DataFrame:
        """Resolve vendors for a DataFrame with ``label`` and ``machines`` columns. Labels must be non-empty."""
        measured_labels, canon = run_concurrently(
            self.decisions.sparkSession, lambda: measure(labels), lambda: self.canon
        )
        resolved_df = vendors.resolve_labels(
            measured_labels.spread(), canon, self.decisions, self.match_score
        )
        if self.resolver is None:
            return resolved_df
        resolved_df = materialize(resolved_df)
        replies = self.resolver.ask(
            "vendor",
            build_resolver_requests(resolved_df, "vendor"),
            choices=canon.representatives,
        )
        return vendors.apply_answers(
            resolved_df, get_latest_answers(replies, "lookup"), canon, self.match_score
        )

    def clean(
        self,
        registry: DataFrame,
        resolve_countries: bool = True,
        resolve_vendors: bool = True,
    ) -> CleaningResult:
        """Clean the six registry fields. Extra columns of any name are passed through and come first in the output.

        ``manufacturer_raw`` holds the manufacturer before resolution; if the column already exists, it is preserved.
        With a resolver, ``country_method`` and ``vendor_method`` record how each name was resolved.
        """
        # Alias passthrough columns by position to avoid name collisions with the intermediate columns below.
        column_names = registry.columns
        aliases = [
            name if name in (*CLEAN_COLUMNS, "row_seq") else f"_c{i}"
            for i, name in enumerate(column_names)
        ]
        passthrough_columns = [
            col(alias).alias(name)
            for alias, name in zip(aliases, column_names)
            if name not in CLEAN_COLUMNS
        ]
        registry = registry.toDF(*aliases)
        should_resolve = {"country": resolve_countries, "manufacturer": resolve_vendors}

        def run_canon_independent_steps() -> (
            tuple[dict[str, DataFrame], list[Measured | None]]
        ):
            spellings = _count_raw_values(
                registry, [field for field in should_resolve if should_resolve[field]]
            )
            return spellings, run_concurrently(
                registry.sparkSession,
                lambda: (
                    self._country_mapping(spellings["country"])
                    if resolve_countries
                    else None
                ),
                lambda: (
                    _get_raw_labels(spellings["manufacturer"])
                    if resolve_vendors
                    else None
                ),
            )

        (counts, (country_mapping, labels)), _ = run_concurrently(
            registry.sparkSession,
            run_canon_independent_steps,
            lambda: self.canon if resolve_vendors else None,
        )
        vendor_mapping = self._vendor_mapping(labels) if labels else None
        keyed_df = registry.drop("country_iso3").selectExpr(
            "*", "country AS typed_country", "manufacturer AS typed_manufacturer"
        )
        df = normalize(keyed_df)
        if "manufacturer_raw" not in df.columns:
            df = df.withColumn("manufacturer_raw", col("manufacturer"))
        decisions = self.decisions.limit(0)
        method_columns = []
        if country_mapping:
            df = _with_countries(df, country_mapping, counts["country"])
            decisions = decisions.union(
                extract_new_decisions(country_mapping.frame, "country")
            )
            method_columns.append("country_method")
        else:
            df = df.withColumn("country_iso3", lit(None).cast("string"))
        if vendor_mapping:
            df = _with_vendors(df, vendor_mapping, counts["manufacturer"])
            decisions = decisions.union(
                extract_new_decisions(vendor_mapping.frame, "vendor")
            )
            method_columns.append("vendor_method")
        return CleaningResult(
            df.select(
                *passthrough_columns,
                *CLEAN_COLUMNS,
                *(method_columns if self.resolver else ()),
            ),
            decisions,
        )

    def resolve_column(
        self,
        df: DataFrame,
        input_column: str,
        output_column: str | None = None,
        method_column: str | None = None,
    ) -> CleaningResult:
        """Resolve the country names in ``input_column`` of any DataFrame, and add or replace ``country_iso3``.

        Values are trimmed but not otherwise cleaned, and nulls are preserved. If given, ``output_column`` also receives
        the resolved name and ``method_column`` the resolution method. All rows and other columns are preserved, and a
        DataFrame without ``input_column`` is returned unchanged.
        """
        if input_column not in df.columns:
            return CleaningResult(df, self.decisions.limit(0))
        join_key, match_column = (
            name.rjust(max(map(len, df.columns)) + 9, "_")
            for name in ("typed", "found")
        )
        keyed_df = df.withColumn(
            join_key, col(quoted_name(input_column)).cast("string")
        )
        counts = keyed_df.groupBy(join_key).agg(count("*").alias("machines")).dropna()
        resolved_df = self.resolve_countries(
            counts.withColumn("country_raw", strip(join_key))
        )
        mapping = measure(
            resolved_df.select(join_key, "lookup", "country", "country_iso3", "method")
        )
        lookup = mapping.view(
            lambda mapping_df: mapping_df.select(
                join_key, struct(*mapping_df.columns).alias(match_column)
            )
        )
        output_fields = {
            input_column: "country",
            output_column: "country",
            "country_iso3": "country_iso3",
            method_column: "method",
        }
        joined_df = lookup_join(keyed_df, lookup, join_key).drop(join_key)
        result_df = joined_df.withColumns(
            {
                name: col(match_column)[field]
                for name, field in output_fields.items()
                if name
            }
        )
        return CleaningResult(
            result_df.drop(match_column),
            extract_new_decisions(mapping.frame, "country"),
        )

    def _country_mapping(self, raw_counts: DataFrame) -> Measured:
        spellings = raw_counts.select(
            "*", prevent_inlining(stated_value("typed_country")).alias("country_raw")
        )
        resolved_df = self.resolve_countries(spellings.where("country_raw IS NOT NULL"))
        return measure(
            resolved_df.select(
                "typed_country", "lookup", "country", "country_iso3", "method"
            )
        )

    def _vendor_mapping(self, labels: Measured) -> Measured:
        return measure(
            self.resolve_vendors(labels).select(
                "typed_manufacturer", "lookup", "vendor", "method"
            )
        )


def _get_raw_labels(raw_counts: DataFrame) -> Measured:
    labels = raw_counts.select(
        "*",
        prevent_inlining(clean_name(stated_value("typed_manufacturer"))).alias("label"),
    )
    return measure(labels.where("label != ''"))


def _count_raw_values(registry: DataFrame, fields: list[str]) -> dict[str, DataFrame]:
    """Count ``machines`` per raw value of each field in a single pass over the registry.

    Mappings use the raw value as the join key, so joining them back requires no per-row string processing.
    """
    if len(fields) < 2:
        return {
            field: registry.groupBy(field).count().toDF(f"typed_{field}", "machines")
            for field in fields
        }
    counts = materialize(
        registry.unpivot([], fields, "field", "typed").groupBy("field", "typed").count()
    )
    return {
        field: counts.where(col("field") == field)
        .drop("field")
        .toDF(f"typed_{field}", "machines")
        for field in fields
    }


def _with_countries(df: DataFrame, mapping: Measured, counts: DataFrame) -> DataFrame:
    lookup = mapping.view(
        lambda mapping_df: mapping_df.drop("lookup").withColumnRenamed(
            "method", "country_method"
        )
    )
    return counted_lookup_join(
        df.drop("country"),
        lookup,
        "typed_country",
        counts,
        "machines",
        _row_id_columns(df),
    )


def _with_vendors(df: DataFrame, mapping: Measured, counts: DataFrame) -> DataFrame:
    lookup = mapping.view(
        lambda mapping_df: mapping_df.drop("lookup").withColumnRenamed(
            "method", "vendor_method"
        )
    )
    joined_df = counted_lookup_join(
        df, lookup, "typed_manufacturer", counts, "machines", _row_id_columns(df)
    )
    # A non-null manufacturer with no mapping, such as '-', is one whose label is empty after cleaning.
    return joined_df.withColumn(
        "manufacturer", expr("coalesce(vendor, if(manufacturer IS NULL, NULL, ''))")
    )


def _row_id_columns(df: DataFrame) -> list[str] | None:
    """Return the unique row ID column as a list, or None if the DataFrame has none."""
    return ["row_seq"] if "row_seq" in df.columns else None
