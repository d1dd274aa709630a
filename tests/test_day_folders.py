"""Tests for reading date-partitioned source directories."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from ledgerloom import (
    BLOCKS,
    CONTRACTS,
    DayRange,
    SourceMissingError,
    Unreadable,
    clean,
)
from ledgerloom.quality.completeness import day_completeness
from ledgerloom.sources.deliveries import RAW_BLOCKS, RAW_TABLES
from tests.comparing import assert_same_table, rows
from tests.exports import block, make_source_df

YEAR = DayRange.year(2026)


def land(source, *blocks, **column_overrides):
    source.land(
        BLOCKS,
        make_source_df(source.spark, RAW_BLOCKS, *blocks).withColumns(column_overrides),
    )


def test_reads_only_valid_dates_within_range(source):
    days = [
        "2025-12-31",
        "2026-01-01",
        "2026-12-31",
        "2027-01-01",
        "2026-02-30",
        "2026-1-5",
        "a/b",
        "",
    ]
    land(source, *(block(number, date=day) for number, day in enumerate(days)))
    actual = rows(
        clean(source.extract(BLOCKS, YEAR), BLOCKS), "number", "partition_date"
    )
    assert actual == [(1, date(2026, 1, 1)), (2, date(2026, 12, 31))]


def test_files_outside_date_range_are_never_opened(source, tmp_path):
    land(source, block(1), block(2, date="2025-06-01"))
    # Synthetic corrupt file.
    (tmp_path / "source/blocks/date=2025-06-01/a.parquet").write_text("not Parquet")
    assert rows(source.extract(BLOCKS, YEAR), "number") == [(1,)]


def test_missing_directory_error_includes_table_name(source):
    land(source, block())
    with pytest.raises(SourceMissingError, match="contracts: no source data"):
        source.extract(CONTRACTS, YEAR)


def test_range_without_files_returns_no_rows(source, tmp_path):
    land(source, block(date="2025-01-01"))
    assert clean(source.extract(BLOCKS, YEAR), BLOCKS).isEmpty()
    (tmp_path / "source/blocks/date=2026-01-01").mkdir()
    assert clean(source.extract(BLOCKS, YEAR), BLOCKS).isEmpty()


def test_partition_column_may_also_be_stored_in_data_files(spark, source, tmp_path):
    make_source_df(spark, RAW_BLOCKS, block()).write.parquet(
        str(tmp_path / "source/blocks/date=2026-01-01")
    )
    assert rows(clean(source.extract(BLOCKS), BLOCKS), "partition_date") == [
        (date(2026, 1, 1),)
    ]


def test_column_types_may_differ_across_partitions(spark, source):
    blocks = [block(number, date=f"2026-01-0{number}") for number in range(1, 5)]
    land(source, *blocks[:2])
    land(
        source,
        blocks[2],
        size=col("size").cast("string"),
        number=col("number").cast("int"),
    )
    land(
        source,
        blocks[3],
        size=col("size") + 0.5,
        timestamp=timestamp_seconds("timestamp"),
    )
    expected = clean(
        make_source_df(spark, RAW_BLOCKS, *blocks), BLOCKS, unreadable=Unreadable.FLAG
    )
    assert_same_table(
        clean(source.extract(BLOCKS), BLOCKS, unreadable=Unreadable.FLAG), expected
    )


def test_late_arriving_file_may_have_different_column_type(source):
    land(source, block(1))
    land(source, block(2), size=lit(" 7 "))
    assert rows(clean(source.extract(BLOCKS), BLOCKS), "number", "size") == [
        (1, 640),
        (2, 7),
    ]


def test_day_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        DayRange(date(2026, 2, 1), date(2026, 1, 1))


def test_reports_match_on_partitioned_and_flat_exports(
    spark, source, tmp_path, hostile_export
):
    for table in RAW_TABLES:
        source.land(table.spec, table.read(spark, hostile_export))
    partitioned_report_df = day_completeness(spark, str(tmp_path / "source"))
    assert_same_table(partitioned_report_df, day_completeness(spark, hostile_export))
