"""Source data profiling: duplicates, value ranges and malformed identifiers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    struct,
    trim,
    when,
)

from ledgerloom.functions.amounts import total
from ledgerloom.operators.cleaning import source_columns
from ledgerloom.operators.reshape import prepend_literal_columns, union_all
from ledgerloom.sources.deliveries import (
    RAW_BLOCKS,
    RAW_CONTRACTS,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    SourceTable,
)
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.tables import BIGINT, DOUBLE, TEXT, TRANSACTIONS

# Number of hex digits after the 0x prefix for each identifier. Bytecode may have any even number.
_HEX_LENGTHS = {
    "hash": 64,
    "block_hash": 64,
    "miner": 40,
    "address": 40,
    "from_address": 40,
    "to_address": 40,
    "receipt_contract_address": 40,
}


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Count, per table, the rows left by each deduplication strategy and the keys that still conflict."""
    table_keys = (
        (RAW_BLOCKS, "hash"),
        (RAW_TRANSACTIONS, "hash"),
        (RAW_CONTRACTS, "address"),
    )
    return union_all(
        _count_duplicates(table.read(spark, root), table, key)
        for table, key in table_keys
    )


def _count_duplicates(raw_df: DataFrame, table: SourceTable, key: str) -> DataFrame:
    """Compute duplicate counts for one table, shuffling only the trimmed rows in full.

    Each trimmed row has at most one unpadded raw variant, so only the few raw rows with whitespace
    padding need to be deduplicated separately.
    """
    source_df = source_columns(raw_df, table.spec)
    string_columns = [
        field.source for field in table.spec.fields if field.data_type == TEXT
    ]
    is_padded = expr(
        " OR ".join(f"NOT trim({name}) <=> {name}" for name in string_columns)
    )
    key_counts_df = (
        source_df.withColumn("is_bare", ~is_padded)
        .withColumns({name: trim(name) for name in string_columns})
        .groupBy(*source_df.columns)
        .agg(count("*").alias("copies"), F.max("is_bare").alias("is_bare"))
        .groupBy(key)
        .agg(
            F.sum("copies").alias("copies"),
            count_if("is_bare").alias("spellings"),
            count("*").alias("versions"),
        )
    )
    padded_count_df = (
        source_df.filter(is_padded).distinct().agg(count("*").alias("spellings"))
    )
    metrics_df = key_counts_df.unionByName(
        padded_count_df, allowMissingColumns=True
    ).agg(
        total("copies").alias("raw_rows"),
        total("spellings").alias("distinct_raw"),
        total("versions").alias("distinct_trimmed"),
        count(key).alias("distinct_keys"),
        count_if(col(key).isNotNull() & (col("versions") > 1)).alias(
            "conflicting_keys"
        ),
    )
    return prepend_literal_columns(metrics_df, table_name=table.name)


def transactions_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Return the null count, exact distinct count and range of each loaded transaction column, before cleaning.

    String ranges are based on length; numeric ranges ignore NaN and infinity.
    """
    return profile_columns(
        source_columns(RAW_TRANSACTIONS.read(spark, root), TRANSACTIONS)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string, bigint and double columns with one scan and one shuffle of distinct values."""
    value_types = {"text": TEXT, "whole": BIGINT, "real": DOUBLE}
    column_structs = []
    for index, column in enumerate(df.schema):
        if column.dataType not in value_types.values():
            raise TypeError(
                f"cannot profile {column.name} of type {column.dataType.simpleString()}"
            )
        typed_values = (
            (col(column.name) if column.dataType == field_type else lit(None)).alias(
                field_name
            )
            for field_name, field_type in value_types.items()
        )
        column_structs.append(struct(lit(index).alias("index"), *typed_values))

    is_null = expr("text IS NULL AND whole IS NULL AND real IS NULL")
    range_value = expr(
        "coalesce(length(text), whole, IF(abs(real) < double('inf'), real, NULL))"
    )
    metrics_df = (
        df.select(inline(array(*column_structs)))
        .groupBy("index", *value_types)
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("total_rows"),
            total(when(is_null, col("count"))).alias("null_rows"),
            count_if(~is_null).alias("distinct_values"),
            F.min(range_value).alias("lowest"),
            F.max(range_value).alias("highest"),
        )
    )
    column_names_df = create_dataframe(
        df.sparkSession, enumerate(df.columns), "index int, column_name string"
    )
    count_columns = ["total_rows", "null_rows", "distinct_values"]
    return (
        column_names_df.join(metrics_df, "index", "left")
        .drop("index")
        .fillna(0, count_columns)
    )


def hex_format_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count hashes, addresses and bytecode by format after trimming. Any format other than 'valid' breaks joins.

    `padded` counts the values changed by trimming.
    """

    def audit_table(table: SourceTable) -> DataFrame:
        string_columns = [
            field.source for field in table.spec.fields if field.data_type == TEXT
        ]
        classified_df = table.read(spark, root).select(
            inline(array(*map(_classify_hex_format, string_columns)))
        )
        counts_df = classified_df.groupBy("column_name", "verdict").agg(
            count("*").alias("cells"), count_if("padded").alias("padded")
        )
        return prepend_literal_columns(counts_df, table_name=table.name)

    return union_all(map(audit_table, RAW_TABLES))


def _classify_hex_format(name: str) -> Column:
    trimmed = trim(name)
    byte_length = octet_length(trimmed)
    has_valid_length = (
        byte_length == 2 + _HEX_LENGTHS[name]
        if name in _HEX_LENGTHS
        else byte_length % 2 == 0
    )
    format_status = (
        when(trimmed.isNull(), "null")
        .when(byte_length == 0, "empty")
        .when(has_valid_length & trimmed.rlike(r"\A0x[0-9a-f]*+\z"), "valid")
        .when(has_valid_length & trimmed.rlike(r"\A0x\p{XDigit}*+\z"), "upper_case")
        .otherwise("malformed")
    )
    is_padded = byte_length < octet_length(name)
    return struct(
        lit(name).alias("column_name"),
        format_status.alias("verdict"),
        is_padded.alias("padded"),
    )
