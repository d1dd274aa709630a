"""Loads that quarantine invalid rows with their failure reasons instead of rejecting the whole batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructField, StructType

from ledgerloom.functions.rows import row_checksum
from ledgerloom.operators.cleaning import (
    BAD_COLUMNS,
    Dedup,
    Unreadable,
    clean,
    cast_to_spec,
    enrich,
    has_fallible_casts,
    source_columns,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.rules import (
    BROKEN_RULES_COLUMN,
    is_invalid_row,
    require_readable,
    split_valid_invalid,
)
from ledgerloom.operators.schema_gate import check_schema
from ledgerloom.sinks.warehouse import Warehouse, observe_fingerprint
from ledgerloom.sources.deliveries import (
    RAW_BLOCKS,
    RAW_TRANSACTIONS,
    TEXT_BLOCKS,
    TEXT_TRANSACTIONS,
)
from ledgerloom.spec import TableSpec
from ledgerloom.storage import ScratchDir, Staged, freeze
from ledgerloom.tables import (
    BLOCKS,
    EXACT_TRANSACTIONS,
    NO_NEGATIVE_VALUE,
    TEXT,
    TRANSACTIONS,
)

DESTINATION_COLUMN = "destination"


def load_with_quarantine(
    raw: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    dedup: Dedup = Dedup.RAW,
    unreadable: Unreadable = Unreadable.FLAG,
) -> DataFrame:
    """Append valid rows to the spec's target table and invalid rows to its quarantine table.

    Returns the union of both tables, with a `destination` column to distinguish them.
    """
    # If no cast can fail, skip flagging so the staged files match the table schema and need no rewrite.
    cleaned_df = clean(
        raw,
        spec,
        dedup,
        unreadable if has_fallible_casts(raw, spec) else Unreadable.NULL,
    )
    return _route_rows(cleaned_df, spec, warehouse)


def load_text_export(
    text_df: DataFrame, spec: TableSpec, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Like `load_with_quarantine`, for an export in which every column is a string.

    Quarantined rows keep their raw values as `original_<column>`, so that they can be corrected.
    If `strict`, any unparseable value raises `RejectedRowsError` before anything is shuffled or
    written.
    """
    if strict:
        require_readable(cast_to_spec(text_df, spec, Unreadable.FLAG), spec)
    original_columns = {f"original_{name}": col(name) for name in spec.source_columns}
    deduplicated_df = (
        source_columns(text_df, spec).distinct().withColumns(original_columns)
    )
    typed_df = cast_to_spec(
        deduplicated_df, spec, Unreadable.FLAG, keep=list(original_columns)
    )
    is_invalid = is_invalid_row(typed_df, spec)
    originals_if_invalid = {
        name: when(is_invalid, col(name)) for name in original_columns
    }
    return _route_rows(typed_df.withColumns(originals_if_invalid), spec, warehouse)


def reprocess_quarantine(spec: TableSpec, warehouse: Warehouse) -> DataFrame:
    """Load the quarantined rows that now pass the spec's rules, and return the appended rows.

    The quarantine table is left unchanged as an audit trail. Rows already in the target table are
    skipped, so reprocessing is idempotent. Only stored rows with a matching checksum are
    compared in full.
    """
    quarantined_df = warehouse.read(spec.quarantine, spec.schema.add(BAD_COLUMNS, TEXT))
    checksum = row_checksum(spec.columns).alias("checksum")
    with ScratchDir(warehouse.spark) as scratch:
        valid_df = scratch.freeze(
            quarantined_df.filter(~is_invalid_row(quarantined_df, spec)).select(
                *spec.columns, checksum
            )
        )
        stored_df = warehouse.read(spec.target, spec.schema).select("*", checksum)
        checksum_matches_df = lookup(
            stored_df, valid_df.select("checksum").distinct(), "checksum", "semi"
        )
        new_df = valid_df.select(*spec.columns).exceptAll(
            checksum_matches_df.select(*spec.columns)
        )
        released_df = freeze(enrich(new_df, spec))
    warehouse.append(released_df, spec.target)
    return released_df


def quarantine_schema(spec: TableSpec) -> StructType:
    """Return the quarantine schema shared by all loads. Only text exports populate the `original_*` columns."""
    diagnostic_columns = (
        BAD_COLUMNS,
        BROKEN_RULES_COLUMN,
        *(f"original_{name}" for name in spec.source_columns),
    )
    return StructType(
        [*spec.schema, *(StructField(name, TEXT) for name in diagnostic_columns)]
    )


def _route_rows(df: DataFrame, spec: TableSpec, warehouse: Warehouse) -> DataFrame:
    check_schema(df, spec)
    df, get_batch_name = observe_fingerprint(df)
    with ScratchDir(warehouse.spark) as scratch:
        staged_valid, invalid_df = split_valid_invalid(df, spec, scratch)
        invalid_df = invalid_df.to(quarantine_schema(spec)).fillna("", BAD_COLUMNS)
        warehouse.publish(Staged(invalid_df), spec.quarantine, get_batch_name())
        warehouse.publish(staged_valid, spec.target, get_batch_name())
    loaded_df = warehouse.read(spec.target, staged_valid.rows.schema).withColumn(
        DESTINATION_COLUMN, lit("loaded")
    )
    quarantined_df = warehouse.read(spec.quarantine, invalid_df.schema).withColumn(
        DESTINATION_COLUMN, lit("quarantine")
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True).fillna(
        "", [BAD_COLUMNS, BROKEN_RULES_COLUMN]
    )


def blocks_quarantine_load(spark: SparkSession, export: str) -> DataFrame:
    """Load valid blocks, quarantine invalid ones, and return each block with its destination."""
    raw = RAW_BLOCKS.read_as_stored(spark, export)
    warehouse = Warehouse.parquet(spark)
    stored_df = load_with_quarantine(raw, BLOCKS, warehouse, Dedup.RAW, Unreadable.NULL)
    return stored_df.select(
        *BLOCKS.loaded_columns, BROKEN_RULES_COLUMN, DESTINATION_COLUMN
    )


def transactions_quarantine_load(spark: SparkSession, export: str) -> DataFrame:
    """Load valid transactions, deduplicated after trimming, and quarantine invalid ones."""
    raw = RAW_TRANSACTIONS.read_as_stored(spark, export)
    warehouse = Warehouse.parquet(spark)
    stored_df = load_with_quarantine(
        raw, TRANSACTIONS, warehouse, Dedup.NORMALISED, Unreadable.NULL
    )
    return stored_df.select(
        *TRANSACTIONS.columns, BROKEN_RULES_COLUMN, DESTINATION_COLUMN
    )


def transactions_quarantine_release(spark: SparkSession, export: str) -> DataFrame:
    """Quarantine invalid transactions, then relax the value rule to allow 0 and return the released rows."""
    raw = RAW_TRANSACTIONS.read_as_stored(spark, export)
    warehouse = Warehouse.parquet(spark)
    load_with_quarantine(raw, TRANSACTIONS, warehouse, Dedup.NORMALISED)
    return reprocess_quarantine(TRANSACTIONS.with_rule(NO_NEGATIVE_VALUE), warehouse)


def text_blocks_load(
    spark: SparkSession, export: str, strict: bool = False
) -> DataFrame:
    """Load the all-string block export, quarantining rows that fail parsing or validation."""
    text_df = TEXT_BLOCKS.read_as_stored(spark, export)
    stored_df = load_text_export(text_df, BLOCKS, Warehouse.parquet(spark), strict)
    return stored_df.select(*BLOCKS.columns, BAD_COLUMNS, DESTINATION_COLUMN)


def text_transactions_load(
    spark: SparkSession, export: str, strict: bool = False
) -> DataFrame:
    """Load the all-string transaction export with exact wei precision, quarantining invalid rows."""
    text_df = TEXT_TRANSACTIONS.read_as_stored(spark, export)
    stored_df = load_text_export(
        text_df, EXACT_TRANSACTIONS, Warehouse.parquet(spark), strict
    )
    return stored_df.select(
        *EXACT_TRANSACTIONS.columns, BAD_COLUMNS, DESTINATION_COLUMN
    )
