"""Normalize licence text to a canonical form that ignores differences with no effect on meaning.

The steps follow the SPDX matching guidelines. Text is lowercased; whitespace, punctuation, comment
markers and copyright lines are removed; and equivalent spellings are mapped to a single form.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, sha2

# Require a year, symbol or placeholder after "copyright": wrapped licence lines can start with "copyright notice".
_COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}©(\n]*+(?:copyright\h*(?:\(c\)|[©\d<\[{])|©|\(c\)\h*\d).*"
)
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]+"
_ALL_RIGHTS_RESERVED = "allrightsreserved"

# Maps each spelling variant to its canonical form. Both are written without spaces or hyphens.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def normalize_licence_text(text: Column) -> Column:
    """Lowercase the text, strip copyright lines, and keep only letters, digits and newlines."""
    lines = regexp_replace(lower(text), _COPYRIGHT_LINE_PATTERN, "")
    return regexp_replace(_replaced(lines, ("&", "and")), _NON_ALPHANUMERIC_PATTERN, "")


def join_normalized_lines(lines: Column) -> Column:
    """Join normalized lines into one string, dropping "All rights reserved" as part of the copyright notice."""
    return reduce(_replaced, [("\n", ""), (_ALL_RIGHTS_RESERVED, "")], lines)


def canonical_digest(normalized_text: Column) -> Column:
    """Return the hex SHA-256 of a normalized line or joined text, after replacing spelling variants."""
    return sha2(reduce(_replaced, _SPELLING_VARIANTS.items(), normalized_text), 256)


def _replaced(text: Column, replacement: tuple[str, str]) -> Column:
    return replace(text, *map(lit, replacement))
