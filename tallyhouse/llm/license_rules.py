"""Signature rules for licence detection, loaded from ``license_rules.txt``."""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple

# Maximum number of words that a rule may match.
MAX_RULE_WORDS = 32

# Confidence by evidence type. A rule's confidence is also its priority.
CONFIDENCE = {
    "hint": 0.3,
    "phrase": 0.5,
    "name": 0.6,
    "version": 0.8,
    "text": 0.9,
    "link": 0.95,
    "tag": 1.0,
}

# Macros that are expanded in rule patterns.
PATTERN_MACROS = {
    "<licence>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<spdx>": "spdx license identifier",
    "<cc>": "creative commons attribution",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
}


class LicenseRule(NamedTuple):
    """A regex over lowercase words separated by single spaces. Every match must contain ``keyword``."""

    label: str
    evidence: str
    keyword: str
    pattern: str


def parse_rules(text: str) -> tuple[LicenseRule, ...]:
    """Parse one rule per line as label, evidence, keyword and pattern. Lines that start with ``#`` are comments."""
    for macro, regex in PATTERN_MACROS.items():
        text = text.replace(macro, regex)
    lines = [line.strip() for line in text.splitlines()]
    return tuple(
        LicenseRule(*line.split(maxsplit=3))
        for line in lines
        if line and not line.startswith("#")
    )


RULES = parse_rules(
    resources.files(__package__)
    .joinpath("license_rules.txt")
    .read_text(encoding="utf-8")
)
