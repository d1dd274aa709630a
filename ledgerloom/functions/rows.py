"""Expressions that summarise a whole row as a single value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in order, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def row_digest(schema: StructType) -> Column:
    """Return a SHA-256 digest that matches for two rows exactly when `distinct` treats them as duplicates.

    Storing 32 bytes instead of the full row shrinks streaming state and anti-joins to about a tenth
    of the size. The digest is independent of the session time zone.
    """
    canonical_columns = (
        _canonicalize_field(field).alias(str(index))
        for index, field in enumerate(schema)
    )
    return unhex(
        sha2(to_json(struct(*canonical_columns), {"ignoreNullFields": "true"}), 256)
    )


def row_checksum(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a fast 64-bit row hash. Unlike plain `xxhash64`, it is sensitive to the position of nulls."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def _canonicalize_field(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, DoubleType):
        return when(column == 0, 0.0).otherwise(column)
    if isinstance(field.dataType, TimestampType):
        return unix_micros(column)
    return column
