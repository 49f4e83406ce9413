"""Extract speed, technology and bundle type from free-text package names.

The parsers expect the output of `lowercase_ascii`, so each name is only lowercased once.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from holdfast.functions.sql import literal

OTHER_PACKAGE = "Other_Package"


class PackageRule(NamedTuple):
    """A category and the substrings and whole words that identify it in a package name."""

    meaning: str
    substrings: Sequence[str] = ()
    words: Sequence[str] = ()


# Advertised speeds, in Mbit/s, that occur in package names.
SPEEDS = ("35", "65", "150", "250", "500", "900")

# Technology classification rules. The first match wins.
TECH_RULES = (
    PackageRule("fttp_cf", ["fttp-cf"]),
    PackageRule("fttp_or", ["fttp-or"]),
    PackageRule("gfast", ["gfast"]),
    PackageRule("fttc", ["fttc"]),
    PackageRule("mpf", words=["mpf", "smpf"]),
    PackageRule("ips", words=["ips"]),
    PackageRule("wlr", words=["wlr"]),
)

# Bundle classification rules. The first match wins.
BUNDLE_RULES = (
    PackageRule("broadband_tv", words=["tv"]),
    PackageRule("broadband_voip", words=["voip"]),
    PackageRule("voice_only", ["voice only"]),
    PackageRule("broadband_only", ["data only"]),
    PackageRule("broadband_calls", ["call", "bb with"]),
    PackageRule("broadband_only", ["broadband", "fibre"], words=["bb"]),
)


def lowercase_ascii(name: str) -> str:
    """Lowercase ASCII letters only, which is sufficient for the matching rules."""
    return f"translate({name}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _whole_word_pattern(pattern: str) -> str:
    """Wrap a regex in Unicode word boundaries (no adjacent letter, digit or underscore)."""
    return rf"r'(?:^|[^\p{{L}}\p{{N}}_])({pattern})(?![\p{{L}}\p{{N}}_])'"


def _matches_rule(name: str, rule: PackageRule) -> str:
    # The substring check short-circuits the much slower regex for most names.
    word_conditions = (
        f"contains({name}, '{word}') AND {name} RLIKE {_whole_word_pattern(word)}"
        for word in rule.words
    )
    return " OR ".join(
        [
            *(f"contains({name}, '{substring}')" for substring in rule.substrings),
            *word_conditions,
        ]
    )


def _classify_by_rules(name: str, rules: Sequence[PackageRule], default: str) -> str:
    cases = " ".join(
        f"WHEN {_matches_rule(name, rule)} THEN {literal(rule.meaning)}"
        for rule in rules
    )
    return (
        f"CASE WHEN {name} IS NULL THEN 'unknown' {cases} ELSE {literal(default)} END"
    )


def package_speed(name: str) -> str:
    """Extract the first advertised speed in the name as a double, or null if there is none."""
    return f"double(nullif(regexp_extract({name}, {_whole_word_pattern('|'.join(SPEEDS))}, 1), ''))"


def package_tech(name: str) -> str:
    """Classify the package technology, defaulting to 'unknown'."""
    return _classify_by_rules(name, TECH_RULES, "unknown")


def package_bundle(name: str) -> str:
    """Classify the bundle type: 'other' if no rule matches, 'unknown' if the name is null."""
    return _classify_by_rules(name, BUNDLE_RULES, "other")
