"""Tests for parsing raw cell values. The malformed values are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions import cells
from ledgerloom.functions.rows import row_digest
from ledgerloom.sources.literals import create_dataframe
from tests.comparing import rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(request, spark, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def apply_parser(parser, texts) -> dict:
        raw_df = create_dataframe(spark, zip(texts), "text string")
        return dict(raw_df.select("text", parser(col("text"))).collect())

    return apply_parser


def test_parse_bigint_accepts_only_signed_ascii_digits_within_64_bits(read):
    valid = {" +007 ": 7, "-0": 0, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = [
        "",
        " ",
        "12.0",
        "12e3",
        "1,200",
        "0x12",
        "5\n",
        "\t5",
        "٣",
        str(2**63),
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert read(cells.parse_bigint, expected) == expected


def test_parse_double_accepts_fractions_exponents_and_special_values(read):
    valid = {
        "1e3": 1000.0,
        " .5 ": 0.5,
        "5.": 5.0,
        "9" * 25: 1e25,
        "-Infinity": -math.inf,
    }
    expected = valid | dict.fromkeys(
        ["", ".", "12d", "1f", "0x1p3", "inf", "nan", "e5", "1e"]
    )
    assert read(cells.parse_double, expected) == expected
    assert math.isnan(read(cells.parse_double, ["NaN"])["NaN"])


def test_parse_wei_returns_exact_value_or_null(read):
    valid = {
        "1000000000000000001": 10**18 + 1,
        "1.250000E+17": 125 * 10**15,
        " -12.000 ": -12,
        "1200e-2": 12,
        ".5e1": 5,
        "9" * 38: 10**38 - 1,
        "0" * 50 + "3": 3,
        "0." + "0" * 50 + "7e51": 7,
        "0.0e99999999999": 0,
    }
    invalid = [
        "12.5",
        "1e-1",
        "1e38",
        "9" * 39,
        "1e99999999999",
        "1e2147483647",
        "NaN",
        "",
        ".",
    ]
    expected = valid | dict.fromkeys([*invalid, "1." + "0" * 45 + "1"])
    assert read(cells.parse_wei, expected) == expected


def test_parse_day_accepts_only_valid_iso_dates(read):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2026-02-29",
        "2026-1-5",
        "2026/01/05",
        " 2026-01-05",
        "2026-01-05\n",
        "0000-01-01",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert read(cells.parse_day, expected) == expected


def test_ascii_lower_lowercases_only_ascii_letters(read):
    expected = {"0XAB": "0xab", "0XÄB": "0xÄb", None: None}
    assert read(cells.ascii_lower, expected) == expected


def test_epoch_to_timestamp_keeps_ambiguous_dst_times_distinct(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_overlap_epochs = [1_762_061_400, 1_762_065_000]
    seconds_df = create_dataframe(spark, zip(dst_overlap_epochs), "second bigint")
    actual = rows(seconds_df.select(cells.epoch_to_timestamp(col("second"))))
    assert actual == [(second * 10**6,) for second in dst_overlap_epochs]


def test_epoch_to_timestamp_is_null_outside_years_1_to_9999(spark):
    boundary_values = [
        cells.FIRST_SECOND - 1,
        cells.FIRST_SECOND,
        cells.LAST_SECOND,
        cells.LAST_SECOND + 1,
    ]
    seconds_df = create_dataframe(spark, zip(boundary_values), "second bigint")
    valid_df = seconds_df.filter(cells.epoch_to_timestamp(col("second")).isNotNull())
    assert rows(valid_df) == [(cells.FIRST_SECOND,), (cells.LAST_SECOND,)]


def test_row_digest_matches_distinct_semantics(spark):
    texts = [
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        ("null", "ab"),
        ('","1":"', None),
    ]
    numbers = [0.0, -0.0, math.nan, math.nan, None, 0.1 + 0.2, 0.3]
    df = create_dataframe(
        spark, [(*t, n) for t in texts for n in numbers], "a string, b string, n double"
    )
    assert (
        df.select(row_digest(df.schema)).distinct().count()
        == df.distinct().count()
        == 30
    )
