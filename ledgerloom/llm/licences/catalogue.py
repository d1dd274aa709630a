"""Catalogue of known licences, stored as digests of their full texts and one-line notices."""

from collections.abc import Iterator
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.llm.licences.canonical import (
    join_normalized_lines,
    canonical_digest,
    normalize_licence_text,
)
from ledgerloom.sources.literals import create_dataframe

# Licence families, ordered from least to most restrictive.
FAMILIES = ("public-domain", "permissive", "copyleft", "non-commercial", "proprietary")

# Maps each SPDX identifier to its family, followed by the aliases used in notices and titles.
_LICENCES = {
    "CC0-1.0": ("public-domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain",),
    "0BSD": ("permissive", "BSD Zero Clause"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "ISC": ("permissive",),
    "MIT": ("permissive", "MIT License (MIT)"),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, version 1.3"),
    "GPL-2.0": ("copyleft", "GPLv2", "GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "GPLv3", "GNU General Public License, version 3"),
    "LGPL-2.1": (
        "copyleft",
        "LGPLv2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
}

# Notices are generated from every combination of subject, verb, article, licence name and suffix.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")
_NOTICE_SUFFIXES = ("", "License")

_ALL_RIGHTS_RESERVED_ENTRY = (
    "LicenseRef-All-Rights-Reserved",
    "proprietary",
    "All rights reserved.",
)

# Canonical digests of the published texts of long licences. Short licences are stored in the `texts` directory.
_LONG_TEXT_DIGESTS = {
    "CC0-1.0": "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    "Apache-2.0": "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
    "GFDL-1.3": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-2.0": "6b0593b5fafa9ab7a6f7dbaabdb9ef339a4011dafc15d1a157cd626b5adac273",
    "GPL-3.0": "2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004",
    "LGPL-2.1": "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    "LGPL-3.0": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-2.0": "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
}

# These licences are often distributed without their "how to apply" appendix, which is not part of the terms.
# The digests cover the published text up to "END OF TERMS AND CONDITIONS", with and without that line.
_TERMS_ONLY_DIGESTS = {
    "Apache-2.0": (
        "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9",
        "8fc89300d6144d798e99174525314a7abbea202e511feb0823b819c3612a6376",
    ),
    "GPL-2.0": (
        "7a0458ed51d60e724cfadc3200b020e3bd9c6637fba52c6a82c59865262eab38",
        "cfc7e18453feb1c8de0b3e12533871e84cc5512bbc4b0d7a3c6aba2533bde742",
    ),
    "GPL-3.0": (
        "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d",
        "dbb87851cec14256d7e26c612cdea702c7f05f5ed1dad90ff6b95d629115d12f",
    ),
    "LGPL-2.1": (
        "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
        "4cb0a757d858efdedd252d4a0eb87fd9361ad812c440caa7de4f81c9767a0988",
    ),
}

_LICENCE_TEXT_SCHEMA = "licence string, family string, text string"


def build_catalogue(licence_texts: DataFrame) -> DataFrame:
    """Build catalogue entries for custom licences from rows of `licence`, `family` and full `text`."""
    digest = canonical_digest(
        join_normalized_lines(normalize_licence_text(col("text")))
    )
    return licence_texts.select("licence", "family", digest.alias("digest"))


def standard_catalogue(spark: SparkSession) -> DataFrame:
    """Return the `licence`, `family` and `digest` of common licence texts and notices."""
    notices = create_dataframe(
        spark, [_ALL_RIGHTS_RESERVED_ENTRY, *_iter_notices()], _LICENCE_TEXT_SCHEMA
    )
    return (
        build_catalogue(
            create_dataframe(spark, _iter_short_texts(), _LICENCE_TEXT_SCHEMA)
        )
        .union(
            notices.withColumn(
                "text", canonical_digest(normalize_licence_text(col("text")))
            )
        )
        .union(create_dataframe(spark, _iter_long_text_digests(), _LICENCE_TEXT_SCHEMA))
    )


def _iter_notices() -> Iterator[tuple[str, str, str]]:
    for licence, (family, *aliases) in _LICENCES.items():
        yield licence, family, f"SPDX-License-Identifier: {licence}"
        for parts in product(
            _NOTICE_SUBJECTS,
            _NOTICE_VERBS,
            _NOTICE_ARTICLES,
            [licence, *aliases],
            _NOTICE_SUFFIXES,
        ):
            # With whitespace removed, "a GPL" collides with "AGPL". Skip it so that the stricter licence matches.
            if " a GPL" not in (notice := " ".join(parts)):
                yield licence, family, notice


def _iter_short_texts() -> Iterator[tuple[str, str, str]]:
    """Yield each short licence text, once without a title and once per title variant."""
    for path in sorted(Path(__file__).with_name("texts").glob("*.txt")):
        family, *aliases = _LICENCES[path.stem]
        titles = map(
            " ".join, product(("", "The"), [path.stem, *aliases], _NOTICE_SUFFIXES)
        )
        for title in ("", *titles):
            yield path.stem, family, f"{title}\n{path.read_text()}"


def _iter_long_text_digests() -> Iterator[tuple[str, str, str]]:
    for licence, full_text_digest in _LONG_TEXT_DIGESTS.items():
        for digest in (full_text_digest, *_TERMS_ONLY_DIGESTS.get(licence, ())):
            yield licence, _LICENCES[licence][0], digest
