"""Sort keys and range filters for data skipping in sorted Parquet files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, expr, shiftright, xxhash64
from pyspark.sql.types import LongType, StructField

SORT_KEY_COLUMN = "_place"

_MAX_RANGES = 128
_BIT_SHIFTS = range(0, 64, 4)


def to_sort_key(field: StructField) -> Column:
    """Return the sort key: the column itself if it is a long (e.g. a block height), otherwise its hash."""
    return col(field.name) if field.dataType == LongType() else xxhash64(field.name)


def build_range_filter(sort_keys_df: DataFrame) -> Column:
    """Build a pushdown predicate on `SORT_KEY_COLUMN` that matches all given keys, with few false positives.

    The keys are grouped into aligned buckets that are just wide enough to keep the list of ranges short.
    """
    sort_key = sort_keys_df[0]
    counts = sort_keys_df.agg(
        *(approx_count_distinct(shiftright(sort_key, s), 0.2) for s in _BIT_SHIFTS)
    ).first()
    shift = next(
        s for s, count in zip(_BIT_SHIFTS, counts, strict=True) if count <= _MAX_RANGES
    )
    ranges = []
    for (bucket,) in sorted(
        sort_keys_df.select(shiftright(sort_key, shift)).dropna().distinct().collect()
    ):
        lower = (
            ranges.pop()[0]
            if ranges and ranges[-1][1] + 1 == bucket << shift
            else bucket << shift
        )
        ranges.append((lower, ((bucket + 1) << shift) - 1))
    return expr(
        _build_or_predicate(
            [
                f"{SORT_KEY_COLUMN} >= {lower}L AND {SORT_KEY_COLUMN} <= {upper}L"
                for lower, upper in ranges
            ]
            or ["false"]
        )
    )


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree to limit recursion depth in the query planner."""
    mid = len(conditions) // 2
    return (
        f"({_build_or_predicate(conditions[:mid])}) OR ({_build_or_predicate(conditions[mid:])})"
        if mid
        else conditions[0]
    )
