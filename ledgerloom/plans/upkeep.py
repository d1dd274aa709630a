"""Maintenance of date-partitioned tables: repairing partitions that differ from the source, and compacting small files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr, lit, when, zeroifnull

from ledgerloom.functions.rows import row_digest
from ledgerloom.operators.cleaning import (
    Unreadable,
    clean,
    clean_row_digests,
    cast_to_spec,
    to_warehouse_rows,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.schema_gate import check_schema
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.day_folders import DayRange
from ledgerloom.spec import PARTITION_DATE_FIELD, TableSpec
from ledgerloom.storage import PARQUET_OPTIONS, Folder, ScratchDir, freeze

KEPT, REPLACED = "kept", "replaced"


def repair_partitions(
    raw_df: DataFrame, spec: TableSpec, day_range: DayRange, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the partitions in a date range whose stored rows differ from a fresh load of the source.

    Full rows are compared as multisets, so duplicates count. Returns each day's `stored_rows`,
    `expected_rows`, `missing_rows` and `surplus_rows` before the repair, the `action` taken, and its `final_rows`.
    Validation rules are not applied. A rerun replaces only what an interrupted run left unfinished, if anything.
    """
    daily_spec = spec.by_day()
    source_df = raw_df.filter(day_range.covers(PARTITION_DATE_FIELD.source))
    typed_df = to_warehouse_rows(
        cast_to_spec(source_df, daily_spec, Unreadable.NULL), daily_spec
    )
    check_schema(typed_df, daily_spec)

    def read_stored() -> DataFrame:
        return warehouse.read(spec.target, typed_df.schema).filter(
            day_range.covers(PARTITION_DATE_FIELD.name)
        )

    with ScratchDir(warehouse.spark) as scratch:
        stored_digests_df = read_stored().select(
            PARTITION_DATE_FIELD.name, row_digest(typed_df.schema).alias("digest")
        )
        diff_df = scratch.freeze(
            _diff_rows(stored_digests_df, clean_row_digests(source_df, daily_spec))
        )
        expected_counts = dict(
            diff_df.filter(col("action") == REPLACED)
            .select(PARTITION_DATE_FIELD.name, "expected_rows")
            .collect()
        )
        empty_days = [
            day.isoformat() for day, count in expected_counts.items() if not count
        ]
        # Only partitions that differ are reloaded, so only they need to be recounted.
        changed_df = source_df.filter(
            col(PARTITION_DATE_FIELD.source)
            .cast("string")
            .isin([day.isoformat() for day in expected_counts])
        )
        replacement_df = to_warehouse_rows(
            clean(changed_df, daily_spec, unreadable=Unreadable.NULL, clustered=True),
            daily_spec,
        )
        warehouse.replace_days(
            replacement_df,
            spec.target,
            PARTITION_DATE_FIELD.name,
            empty_days,
            clustered=True,
        )
        new_counts_df = (
            read_stored()
            .filter(col(PARTITION_DATE_FIELD.name).isin(list(expected_counts)))
            .groupBy(PARTITION_DATE_FIELD.name)
            .count()
        )
        final_rows = when(col("action") == KEPT, col("stored_rows")).otherwise(
            zeroifnull("count")
        )
        return freeze(
            diff_df.join(new_counts_df, PARTITION_DATE_FIELD.name, "left")
            .withColumn("final_rows", final_rows)
            .drop("count")
        )


def _diff_rows(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Count missing and surplus rows per day, comparing digests to avoid shuffling full rows."""
    combined_df = stored_df.withColumn("is_stored", lit(True)).unionByName(
        expected_df.withColumn("is_stored", lit(False))
    )
    return (
        combined_df.groupBy(PARTITION_DATE_FIELD.name, "digest")
        .agg(
            count_if("is_stored").alias("have"),
            count_if(~col("is_stored")).alias("want"),
        )
        .groupBy(PARTITION_DATE_FIELD.name)
        .agg(
            F.sum("have").alias("stored_rows"),
            F.sum("want").alias("expected_rows"),
            expr("sum(greatest(want - have, 0)) AS missing_rows"),
            expr("sum(greatest(have - want, 0)) AS surplus_rows"),
        )
        .withColumn(
            "action",
            when(expr("missing_rows + surplus_rows = 0"), KEPT).otherwise(REPLACED),
        )
    )


def count_rows_per_file(table_dir: Folder) -> DataFrame:
    """Return the partition date and row `count` of each non-empty data `file` in a date-partitioned Parquet table."""
    df = table_dir.spark.read.schema(f"{PARTITION_DATE_FIELD.name} date").parquet(
        table_dir.path
    )
    return df.groupBy(
        PARTITION_DATE_FIELD.name, col("_metadata.file_name").alias("file")
    ).count()


def compact_partitions(table_dir: Folder, max_rows: int = 1_000_000) -> None:
    """Compact each daily Parquet partition into the fewest files of at most `max_rows`, skipping those already compact.

    New partitions are staged in a hidden directory and then swapped in; the old ones move to `_replaced`. Each
    run first completes any swaps left by an interrupted run. Concurrent writes to the table are not safe.
    """
    _commit_staged_partitions(table_dir)
    file_counts_df = freeze(count_rows_per_file(table_dir))
    count = col("count")
    is_compact = (F.count("*") == ceil(F.sum(count) / max_rows)) & (
        F.max(count) <= max_rows
    )
    days = [
        day
        for day, compact in file_counts_df.groupBy(PARTITION_DATE_FIELD.name)
        .agg(is_compact)
        .collect()
        if day and not compact
    ]
    if not days:
        return
    row_offset = (
        F.sum(count).over(Window.partitionBy(PARTITION_DATE_FIELD.name).orderBy("file"))
        - count
    )
    offsets_df = file_counts_df.select(
        PARTITION_DATE_FIELD.name,
        col("file").alias("_file"),
        row_offset.alias("_start"),
    )
    partition_paths = (
        (table_dir / f"{PARTITION_DATE_FIELD.name}={day}").path for day in days
    )
    df = table_dir.spark.read.options(
        basePath=table_dir.path, mergeSchema=True
    ).parquet(*partition_paths)
    indexed_df = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    output_file_index = expr(f"(_start + _place) div {max_rows}")
    repartitioned_df = lookup(
        indexed_df, offsets_df, [PARTITION_DATE_FIELD.name, "_file"]
    ).repartition(PARTITION_DATE_FIELD.name, output_file_index)

    temp_dir = table_dir / "_compacting"
    temp_dir.retire(table_dir / "_replaced")
    writer = repartitioned_df.select(*df.columns).write.options(
        **PARQUET_OPTIONS, maxRecordsPerFile=max_rows
    )
    writer.parquet(temp_dir.path, partitionBy=PARTITION_DATE_FIELD.name)
    temp_dir.publish_as(table_dir / "_compacted")
    _commit_staged_partitions(table_dir)


def _commit_staged_partitions(table_dir: Folder) -> None:
    staging_dir = table_dir / "_compacted"
    archive_dir = table_dir / "_replaced"
    for name in staging_dir.names():
        if name.startswith(f"{PARTITION_DATE_FIELD.name}="):
            (table_dir / name).retire(archive_dir)
            (staging_dir / name).publish_as(table_dir / name)
    staging_dir.retire(archive_dir)
