"""Dry-run reports for the load's quality gates: schema validation, row-level rules and strict casts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from ledgerloom.functions.cells import cast_cell
from ledgerloom.operators.cleaning import Unreadable, clean
from ledgerloom.operators.reshape import (
    prepend_literal_columns,
    summarise_by_label,
    union_all,
)
from ledgerloom.operators.schema_gate import compare_schema, get_schema_status
from ledgerloom.sources.deliveries import RAW_TABLES, TEXT_TABLES, SourceTable
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.tables import TEXT


def schema_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """Report whether each declared column of each source table exists and has the expected type.

    Typed tables are validated as stored, text exports after mapping to their clean column names.
    Only file footers are read.
    """
    report_rows = []
    for table in (*RAW_TABLES, *TEXT_TABLES):
        stored_df = table.read_as_stored(spark, root)
        if table in TEXT_TABLES:
            clean_names = {
                field.source: field.name for field in table.spec.by_day().fields
            }
            stored_df = stored_df.toDF(
                *(clean_names.get(name, name) for name in stored_df.columns)
            )
        checks = compare_schema(stored_df.schema, table.spec)
        for check in checks:
            actual_type = None if check.actual is None else check.actual.simpleString()
            types = (check.expected.simpleString(), actual_type)
            report_rows.append(
                (
                    table.name,
                    check.name,
                    *types,
                    check.status,
                    get_schema_status(checks),
                )
            )
    return create_dataframe(
        spark,
        report_rows,
        "table_name string, column_name string, expected_type string, actual_type string, "
        "status string, verdict string",
    )


def rule_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count, per rule, the cleaned rows that violate it and those it cannot evaluate because of a null value."""

    def count_violations(table: SourceTable) -> DataFrame:
        spec = table.spec
        cleaned_df = clean(table.read(spark, root), spec, unreadable=Unreadable.NULL)
        metrics = {}
        for rule in spec.rules:
            has_null = " OR ".join(f"{column} IS NULL" for column in rule.columns)
            metrics[rule.counter] = (
                count("*").alias("rows_checked"),
                count_if(expr(rule.broken_when)).alias("violations"),
                count_if(expr(has_null)).alias("undecided"),
            )
        return prepend_literal_columns(
            summarise_by_label(cleaned_df, "rule", metrics), table_name=spec.name
        )

    return union_all(
        count_violations(table) for table in RAW_TABLES if table.spec.rules
    )


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Count, per cast column of the text exports, the values that would fail a strict load.

    `example` is the smallest such value, exactly as it appears in the source.
    """

    def count_cast_failures(table: SourceTable) -> DataFrame:
        fields = [
            field for field in table.spec.by_day().fields if field.data_type != TEXT
        ]
        failure_exprs, metrics = {}, {}
        for field in fields:
            value = col(field.source)
            failure_column = f"bad_{field.source}"
            failure_exprs[failure_column] = when(
                cast_cell(value, TEXT, field.data_type).isNull(), value
            )
            metrics[field.source] = (
                lit(field.data_type.simpleString()).alias("target_type"),
                (count(value) - count(failure_column)).alias("readable"),
                count_if(value.isNull()).alias("nulls"),
                count(failure_column).alias("unreadable"),
                F.min(failure_column).alias("example"),
            )
        checked_df = table.read(spark, root).withColumns(failure_exprs)
        return prepend_literal_columns(
            summarise_by_label(checked_df, "column_name", metrics),
            table_name=table.name,
        )

    return union_all(map(count_cast_failures, TEXT_TABLES))
