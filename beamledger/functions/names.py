"""Match keys for company and facility names, and alias rules for known vendors."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    least,
    length,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    trim,
    try_element_at,
    when,
)

from beamledger.functions.text import collapse_whitespace

# Legal forms and stop words, which do not help identify a company.
LEGAL_FORMS = (
    "inc incorporated corp co company ltd limited llc plc gmbh ag sa sarl srl spa bv nv kg oy ab as "
    "pte pty kk ltda sas"
).split()
STOP_WORDS = (
    "the and group international global holding holdings systems system technology technologies "
    "medical health healthcare"
).split()


class AliasRule(NamedTuple):
    """A vendor and the regex patterns that identify it in a label's light key and strong key."""

    vendor: str
    light: str | None = None
    strong: str | None = None


# Known vendors with their former names, acronyms and common typos. The first matching rule wins.
ACSI_PATTERN = "^(acsi|asci)( |$)|advanced cyclotron systems"
ALIAS_RULES = (
    AliasRule("Rosatom", light="rosatom|rossatom"),
    AliasRule(
        "Advanced Cyclotron Systems, Inc. (ACSI)",
        light=ACSI_PATTERN,
        strong="^(acsi|asci)$|advanced cyclotron",
    ),
    AliasRule("Siemens Healthineers", light="siemens|^cti( |$)", strong="^cti$"),
    AliasRule("Avelion (Alcen)", light="pmb", strong="alcen|avelion"),
    AliasRule(
        "Best Cyclotron Systems (BCS)",
        light="^abt( |$)|bcs|advanced beam technologies|best cyclotron systems",
        strong="^abt$|best cyclotron",
    ),
    AliasRule(
        "Sichuan Longevous Beamtech Co., Ltd (LBT)", strong="longevous|(^| )lbt( |$)"
    ),
    AliasRule(
        "TCC (The Cyclotron Corporation)",
        strong="tcc|cyclotron.*corporation|corporation.*cyclotron",
    ),
    AliasRule("Scanditronix", strong="scanditronix"),
    AliasRule("Sumitomo", strong="sumitomo|sumotomo"),
)
KNOWN_VENDORS = [rule.vendor for rule in ALIAS_RULES]

_MIN_CANONICAL_NAME_LENGTH = 3


def clean_name(name: Column | str) -> Column:
    """Normalize whitespace in a name and remove one trailing run of punctuation."""
    return rtrim(rtrim(trim(collapse_whitespace(name)), lit(",.;:-")))


@cache
def light_key(name: str) -> Column:
    """Normalize a name to lowercase words, removing punctuation and short parentheticals."""
    return _words(name, longest_aside=20)


@cache
def strong_key(name: str) -> Column:
    """Normalize a name like ``light_key``, also removing longer parentheticals, legal forms and stop words."""
    noise_pattern = "|".join(LEGAL_FORMS + STOP_WORDS)
    return rtrim(
        regexp_replace(
            _words(name, longest_aside=60), f"(?<![^ ])(?:{noise_pattern})(?: |$)", ""
        )
    )


@cache
def match_key(name: str) -> Column:
    """Return the token-sorted strong key used for similarity scoring."""
    return sort_words(strong_key(name))


def sort_words(key: Column | str) -> Column:
    """Sort the words of a key in code-point order."""
    return array_join(sort_array(split(key, " ")), " ")


@cache
def safe_to_add(name: str) -> Column:
    """Check whether a name is long enough to become a canonical name without matching unrelated labels."""
    return (
        least(length(clean_name(name)), length(strong_key(name)))
        >= _MIN_CANONICAL_NAME_LENGTH
    )


@cache
def alias_rule_no(light: str, strong: str) -> Column:
    """Return the 1-based index of the first alias rule matching a label's light or strong key, or null if none."""
    return coalesce(
        *[
            when(regexp_like(key, lit(pattern)), rule_no)
            for rule_no, rule in enumerate(ALIAS_RULES, start=1)
            for key, pattern in ((light, rule.light), (strong, rule.strong))
            if pattern
        ]
    )


@cache
def alias_vendor(rule_no: str) -> Column:
    """Look up the vendor for an alias rule number."""
    return try_element_at(lit(KNOWN_VENDORS), col(rule_no))


def _words(name: str, longest_aside: int) -> Column:
    without_parentheticals = regexp_replace(
        lower(clean_name(name)), rf"\([^)]{{1,{longest_aside}}}\)", " "
    )
    return trim(regexp_replace(without_parentheticals, r"[^\p{L}\p{N}_]+", " "))
