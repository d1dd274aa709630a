"""Tests for licence scanning. All copyright holders are fictitious."""

import os
import textwrap
from pathlib import Path

import pytest

from ledgerloom.llm.licences import catalogue
from ledgerloom.llm.licences.catalogue import build_catalogue, standard_catalogue
from ledgerloom.llm.licences.scan import scan_licences
from ledgerloom.llm.queries import document_licences
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.storage import freeze
from tests.comparing import query_export, rows
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_prose

LICENCE_TEXTS_DIR = Path(catalogue.__file__).with_name("texts")
MIT = (LICENCE_TEXTS_DIR / "MIT.txt").read_text()
BSD = (LICENCE_TEXTS_DIR / "BSD-3-Clause.txt").read_text()


@pytest.fixture(scope="module")
def known(spark):
    return freeze(standard_catalogue(spark))


def scan_texts(spark, catalogue_df, *texts):
    return [
        row[1:]
        for row in rows(
            scan_licences(make_documents_df(spark, enumerate(texts)), catalogue_df)
        )
    ]


def test_detects_licence_regardless_of_formatting(spark, known):
    variants = [
        MIT,
        f"The MIT Licence\r\n\r\nCopyright (c) 2020 Ada Example\r\n© 2021 Others\r\n{MIT.upper()}",
        textwrap.indent(
            textwrap.fill(
                MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), 23
            ),
            " * ",
        ),
    ]
    assert scan_texts(spark, known, *variants) == [(True, ["MIT"], "permissive")] * 3


def test_all_rights_reserved_inside_licence_is_not_reported_separately(spark, known):
    text = "# Copyright 1999 Example Ltd\n# All rights reserved.\n" + BSD.replace(
        " HOLDER", "\nOWNER"
    )
    assert scan_texts(spark, known, text) == [(True, ["BSD-3-Clause"], "permissive")]


def test_matches_long_licence_by_digest(spark, known):
    bundle = Path(os.environ["TOKENIZER_DIR"], "LICENSES.txt").read_text()
    assert scan_texts(spark, known, bundle[bundle.index("Apache License") :]) == [
        (True, ["Apache-2.0"], "permissive")
    ]


def test_long_licence_matches_without_appendix_but_not_with_missing_clause(
    spark, known
):
    bundle = Path(os.environ["TOKENIZER_DIR"], "LICENSES.txt").read_text()
    terms, last_line, _ = bundle[bundle.index("Apache License") :].partition(
        "END OF TERMS AND CONDITIONS"
    )
    truncated = terms[: terms.index("9. Accepting Warranty")]
    apache = (True, ["Apache-2.0"], "permissive")
    assert scan_texts(spark, known, terms, terms + last_line, truncated) == [
        apache,
        apache,
        (False, [], None),
    ]


def test_modified_terms_and_mentions_do_not_match(spark, known):
    texts = [
        MIT.replace("and/or sell", "but not sell"),
        MIT + "No military use.",
        "Not released under MIT.",
    ]
    assert scan_texts(spark, known, *texts) == [(False, [], None)] * 3


def test_detects_notices_on_any_line_and_reports_strictest_family(spark, known):
    text = f"// SPDX-License-Identifier: MIT\n{generate_prose(1, 30_000)}\nLicenced under CC BY-NC 4.0!\nreleased under GPLv3"
    assert scan_texts(spark, known, text, "All rights reserved.") == [
        (False, ["CC-BY-NC-4.0", "GPL-3.0", "MIT"], "non-commercial"),
        (False, ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    ]


def test_supports_custom_catalogue(spark):
    texts = [("House", "proprietary", "Ours.\nHands off!")]
    custom_df = build_catalogue(
        create_dataframe(spark, texts, "licence string, family string, text string")
    )
    assert scan_texts(spark, custom_df, "ours; hands off", MIT) == [
        (True, ["House"], "proprietary"),
        (False, [], None),
    ]


def test_each_digest_maps_to_one_licence(known):
    assert (
        known.select("digest").distinct().count()
        == known.select("digest", "licence").distinct().count()
    )


def test_edge_case_rows_and_empty_input_have_no_licences(
    odd_documents, no_documents, known
):
    assert rows(scan_licences(odd_documents, known), "licences") == [([],)] * len(
        set(edge_case_rows())
    )
    assert scan_licences(no_documents, known).isEmpty()


def test_detects_all_notices_in_sample(spark, sample_export):
    expected = query_export(
        sample_export,
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)licens|rights res')",
    )
    assert rows(
        document_licences(spark, sample_export).filter("strictest IS NOT NULL"),
        "doc_id",
    ) == rows(expected)
