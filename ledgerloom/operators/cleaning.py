"""Raw data cleaning: deduplicate, cast, trim, rename and add derived columns.

Every step is lazy, except that clustering by day first measures partition sizes. Deduplication is the only
shuffle, and partial aggregation means even a heavily duplicated row is shuffled only once per input split.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    is_valid_utf8,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, FloatType, StringType, StructType

from ledgerloom.functions.cells import cast_can_fail, cast_cell
from ledgerloom.functions.rows import join_matching_names, row_digest
from ledgerloom.operators.clustering import Clustering, distinct_clustered_by
from ledgerloom.operators.schema_gate import require_columns
from ledgerloom.sources.literals import create_empty_dataframe
from ledgerloom.spec import PARTITION_DATE_FIELD, Field, TableSpec

BAD_COLUMNS = "bad_columns"


class Dedup(StrEnum):
    """Whether to deduplicate on raw values or on trimmed and cast values."""

    RAW = "raw"
    NORMALISED = "normalised"


class Unreadable(StrEnum):
    """How to handle a value that can't be cast: fail the job, set it to null, or set it to null
    and list its column in `bad_columns`."""

    FAIL = "fail"
    NULL = "null"
    FLAG = "flag"


def source_columns(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's source columns, matching names case-insensitively."""
    return raw_df.select(*(field.source for field in _stored_types(raw_df, spec)))


def has_fallible_casts(raw_df: DataFrame, spec: TableSpec) -> bool:
    """Return whether casting any source column to its target type can fail."""
    source_types = _stored_types(raw_df, spec).items()
    return any(
        cast_can_fail(source_type, field.data_type)
        for field, source_type in source_types
    )


def cast_to_spec(
    raw_df: DataFrame,
    spec: TableSpec,
    unreadable: Unreadable = Unreadable.FAIL,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Cast and rename source columns to match the spec, then append the columns in `keep`."""
    unreadable = Unreadable(unreadable)
    columns, cast_failures = [], {}
    for field, source_type in _stored_types(raw_df, spec).items():
        source_col = col(field.source)
        value = cast_cell(source_col, source_type, field.data_type)
        if unreadable != Unreadable.NULL and cast_can_fail(
            source_type, field.data_type
        ):
            cast_failures[field.source] = source_col.isNotNull() & value.isNull()
            if unreadable == Unreadable.FAIL:
                error_message = format_string(
                    f"{spec.name}: unreadable {field.source} '%s'", source_col
                )
                value = when(
                    cast_failures[field.source], raise_error(error_message)
                ).otherwise(value)
        columns.append(value.alias(field.name))
    if unreadable == Unreadable.FLAG:
        columns.append(
            join_matching_names(dict(sorted(cast_failures.items()))).alias(BAD_COLUMNS)
        )
    return raw_df.select(*columns, *keep)


def clean(
    raw_df: DataFrame,
    spec: TableSpec,
    dedup: Dedup = Dedup.RAW,
    unreadable: Unreadable = Unreadable.FAIL,
    clustered: bool | Clustering = False,
) -> DataFrame:
    """Deduplicate raw rows and cast them to the spec's schema.

    If the spec includes the partition date, `clustered` clusters by it so a partitioned write needs no extra shuffle.
    Pass True to use `distinct_clustered_by`, or a clustering function bound to precomputed partition sizes.
    """
    cluster_fn = distinct_clustered_by if clustered is True else clustered

    def deduplicate(df: DataFrame, date_col: str) -> DataFrame:
        return cluster_fn(df, date_col) if cluster_fn else df.distinct()

    if Dedup(dedup) == Dedup.RAW:
        return cast_to_spec(
            deduplicate(source_columns(raw_df, spec), PARTITION_DATE_FIELD.source),
            spec,
            unreadable,
        )
    return deduplicate(
        cast_to_spec(raw_df, spec, unreadable), PARTITION_DATE_FIELD.name
    )


def clean_row_digests(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the partition date and `digest` of each row a load would store, with unreadable values as null.

    Assumes valid partition dates. Full rows are never shuffled. As in `clean`, deduplication uses raw values:
    a row that casting may have made equal to another also carries a digest of its raw values until deduplicated.
    """
    raw_cols, maybe_altered = {}, lit(False)
    for field, source_type in _stored_types(raw_df, spec).items():
        source_col = col(field.source)
        if field != PARTITION_DATE_FIELD and source_type != field.data_type:
            maybe_altered |= source_col.isNotNull()
        elif isinstance(field.data_type, StringType):
            maybe_altered |= (
                source_col != cast_cell(source_col, source_type, field.data_type)
            ) | ~is_valid_utf8(source_col)
        # Hash strings as binary so invalid UTF-8 stays distinct, and floats as doubles so -0.0 matches 0.0.
        digest_type = {StringType(): "binary", FloatType(): "double"}.get(
            source_type, source_type
        )
        raw_cols[f"_delivered_{field.name}"] = source_col.cast(digest_type)
    with_raw_cols_df = raw_df.withColumns(raw_cols)
    raw_digest = when(
        maybe_altered, row_digest(with_raw_cols_df.select(*raw_cols).schema)
    ).alias("_spelling")
    enriched_df = enrich(
        cast_to_spec(with_raw_cols_df, spec, Unreadable.NULL, keep=[raw_digest]), spec
    )
    digest = row_digest(enriched_df.select(*spec.loaded_columns).schema).alias("digest")
    return (
        enriched_df.select(PARTITION_DATE_FIELD.name, digest, "_spelling")
        .distinct()
        .drop("_spelling")
    )


def enrich(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Append the spec's derived columns."""
    return df.select(
        "*", *(build_expr().alias(name) for name, build_expr in spec.derived.items())
    )


def to_warehouse_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert cleaned rows to the warehouse schema by dropping metadata columns and adding derived ones."""
    return enrich(df.select(*spec.columns), spec)


def warehouse_schema(spark: SparkSession, spec: TableSpec) -> StructType:
    """Return the warehouse table's schema: the spec's cleaned columns followed by its derived columns."""
    return (
        enrich(create_empty_dataframe(spark, spec.schema), spec).schema
        if spec.derived
        else spec.schema
    )


def _stored_types(raw_df: DataFrame, spec: TableSpec) -> dict[Field, DataType]:
    types_by_name = {column.name.lower(): column.dataType for column in raw_df.schema}
    require_columns(
        spec.name, [name.lower() for name in spec.source_columns], list(types_by_name)
    )
    return {field: types_by_name[field.source.lower()] for field in spec.fields}
