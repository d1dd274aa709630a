"""Detect and reload date partitions made stale by late-arriving rows."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, when

from ledgerloom.functions.amounts import to_exact_decimal
from ledgerloom.functions.rows import row_checksum
from ledgerloom.operators.cleaning import (
    Unreadable,
    clean,
    cast_to_spec,
    to_warehouse_rows,
)
from ledgerloom.operators.schema_gate import check_schema
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.day_folders import DayRange
from ledgerloom.sources.deliveries import RAW_TRANSACTIONS
from ledgerloom.sources.replay import split_at_cutoff
from ledgerloom.spec import PARTITION_DATE_FIELD, TableSpec
from ledgerloom.tables import TRANSACTIONS

STATUS_CURRENT = "current"

_FIRST_LOAD_AT = datetime(2026, 1, 15, 12, tzinfo=UTC)


def reload_partitions(
    raw_df: DataFrame, spec: TableSpec, days: DayRange, warehouse: Warehouse
) -> None:
    """Overwrite the partitions in a date range that have source data. Validation rules are not applied."""
    daily_spec = spec.by_day()
    cleaned_df = clean(
        raw_df.filter(days.covers(PARTITION_DATE_FIELD.source)), daily_spec
    )
    check_schema(cleaned_df, daily_spec)
    warehouse.replace_days(
        to_warehouse_rows(cleaned_df, daily_spec),
        spec.target,
        PARTITION_DATE_FIELD.name,
    )


def audit_partitions(
    raw_df: DataFrame, spec: TableSpec, days: DayRange, warehouse: Warehouse
) -> DataFrame:
    """Report whether each partition in a date range matches what a reload would write.

    `status` is 'current' if it matches, 'stale' if not, 'not_loaded' if only the source has the date, and
    'not_delivered' if only the table has it. The two sides are reconciled by row count and sum of
    checksums, which avoids a row-level join, and deduplication shuffles only two hashes per row.
    """
    daily_spec = spec.by_day()
    checksum = row_checksum(daily_spec.columns).alias("checksum")
    raw_checksum = row_checksum(daily_spec.source_columns, seed=1).alias("spelling")

    def summarize_partitions(df: DataFrame, prefix: str) -> DataFrame:
        aggregations = count("*").alias(f"{prefix}_rows"), F.sum(
            to_exact_decimal("checksum")
        ).alias(f"{prefix}_sum")
        return df.groupBy(PARTITION_DATE_FIELD.name).agg(*aggregations)

    source_df = cast_to_spec(
        raw_df.filter(days.covers(PARTITION_DATE_FIELD.source)),
        daily_spec,
        Unreadable.NULL,
        keep=[raw_checksum],
    )
    stored_df = warehouse.read(spec.target, daily_spec.schema).filter(
        days.covers(PARTITION_DATE_FIELD.name)
    )
    status = (
        when(isnull("stored_rows"), "not_loaded")
        .when(isnull("source_rows"), "not_delivered")
        .when(
            expr("source_rows = stored_rows AND source_sum = stored_sum"),
            STATUS_CURRENT,
        )
        .otherwise("stale")
    )
    return (
        summarize_partitions(
            source_df.select(
                PARTITION_DATE_FIELD.name, "spelling", checksum
            ).distinct(),
            "source",
        )
        .join(
            summarize_partitions(
                stored_df.select(PARTITION_DATE_FIELD.name, checksum), "stored"
            ),
            PARTITION_DATE_FIELD.name,
            "full",
        )
        .select(
            PARTITION_DATE_FIELD.name,
            "source_rows",
            "stored_rows",
            status.alias("status"),
        )
        .fillna(0)
    )


def transactions_reload_days(
    spark: SparkSession,
    export: str,
    first_load_at: datetime = _FIRST_LOAD_AT,
    days: DayRange = DayRange(date(2026, 1, 15), date(2026, 1, 20)),
) -> DataFrame:
    """Load transactions as of `first_load_at`, fully reload a date range, and return the table."""
    raw_df = RAW_TRANSACTIONS.read_as_stored(spark, export)
    warehouse = _build_warehouse_as_of(raw_df, first_load_at)
    reload_partitions(raw_df, TRANSACTIONS, days, warehouse)
    return warehouse.read(TRANSACTIONS.target, TRANSACTIONS.by_day().schema)


def transactions_load_audit(
    spark: SparkSession, export: str, first_load_at: datetime = _FIRST_LOAD_AT
) -> DataFrame:
    """Load transactions as of `first_load_at`, and report which partitions late-arriving rows made stale."""
    raw_df = RAW_TRANSACTIONS.read_as_stored(spark, export)
    return audit_partitions(
        raw_df, TRANSACTIONS, DayRange(), _build_warehouse_as_of(raw_df, first_load_at)
    )


def _build_warehouse_as_of(transactions_df: DataFrame, cutoff: datetime) -> Warehouse:
    """Return a new warehouse with every partition loaded as of `cutoff`."""
    warehouse = Warehouse.parquet(transactions_df.sparkSession)
    on_time_df, _ = split_at_cutoff(transactions_df, cutoff)
    reload_partitions(on_time_df, TRANSACTIONS, DayRange(), warehouse)
    return warehouse
