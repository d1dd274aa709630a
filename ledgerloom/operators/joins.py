"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH_COLUMN = "_key_hash"


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `facts` to `dimension` so that adaptive query execution can split hot keys in `facts`.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A dimension that was just aggregated by the join
    key violates the first condition, and aggregating by that key after the join violates the second;
    either way the hot key ends up in one task. Adding the key's hash to the join keys leaves the
    result unchanged but gives the join its own partitioning, so both conditions hold.

    No broadcast hint is applied; Spark broadcasts the dimension automatically if it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys)
    left = facts.withColumn(_KEY_HASH_COLUMN, key_hash)
    right = dimension.withColumn(_KEY_HASH_COLUMN, key_hash)
    return left.join(right, [*join_keys, _KEY_HASH_COLUMN], how).drop(_KEY_HASH_COLUMN)
