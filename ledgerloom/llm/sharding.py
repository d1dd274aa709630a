"""K-d tree sharding that balances shards by bytes and keeps their metadata ranges narrow.

Each node is split at the byte-weighted median of its widest dimension. All nodes of a level are
split together, and medians are found exactly, without sorting, by refining histograms of a 62-bit
key: the coordinate, then the row's group hash, then its id hash. The hashes allow splitting a value
or group that is too large for one shard. Only the tree itself is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from ledgerloom.llm.frames import constant_array, hash_bucket, num_partitions_for
from ledgerloom.operators.joins import lookup
from ledgerloom.storage import PARQUET_OPTIONS, ScratchDir

_COORDINATE_BITS = 16
_GROUP_BITS = 22
_ID_BITS = 24
_DIGIT_BITS = (_COORDINATE_BITS, 11, 11, 12, 12)
_KEY_BITS = sum(_DIGIT_BITS)

# Allowed deviation from the median, as a fraction of shard size: by default, and to avoid splitting a group.
_TOLERANCE, _GROUP_TOLERANCE = 0.001, 0.01

_LEAST_BANDS, _ROWS_PER_BAND = 1024, 100_000


@dataclass
class _KdTree:
    """An array-backed k-d tree. Node n (1-based) routes a row to 2n + 1 if its key on `axes[n]` >= `cuts[n]`, else to 2n."""

    axes: list[int] = field(default_factory=lambda: [0])
    cuts: list[int] = field(default_factory=lambda: [0])

    def leaf(self) -> Column:
        """Return the 0-based index of each row's leaf node."""
        axes = constant_array(self.axes, "int")
        cuts = constant_array(self.cuts, "long")
        levels = array_repeat(lit(0), len(self.axes).bit_length() - 1)
        node = aggregate(
            levels, lit(1), lambda n, _: 2 * n + (_key(axes[n]) >= cuts[n]).cast("int")
        )
        return node - len(self.axes)


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column],
    size: Column,
    group: Column,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add or replace `shard` and `slot` (the position within the shard), both contiguous from 0.

    Pass either `target_bytes` per shard or the number of `shards`. Numeric dimensions are min-max
    scaled and others are hashed; null and non-finite values sort first. Rows with equal dimensions
    and `group` are co-located unless that would unbalance the shards. Rows that also have the same
    `doc_id`, or a null one, are always co-located. A `size` that is null or below 1 is treated as 1.
    Shards are empty only if rows are too few or too large to fill them. `df` is scanned three times.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    data_types = [column.dataType for column in df.select(*dimensions).schema]
    wrapped_df = df.select(
        struct("*").alias("row"),
        array(*map(_dimension_to_double, dimensions, data_types)).alias("measures"),
        greatest(size.cast("long"), lit(1)).alias("weight"),
        xxhash64(group).alias("group_hash"),
        xxhash64(group, "doc_id").alias("id_hash"),
    )
    with ScratchDir(df.sparkSession) as scratch:
        points_df = scratch.freeze(wrapped_df.drop("row"))
        min_agg, max_agg = _min_max_aggregates("measures", len(dimensions))
        stats = points_df.agg(
            min_agg, max_agg, F.sum("weight").alias("bytes"), count("*").alias("rows")
        ).first()
        total_bytes = stats.bytes or 0
        shards = shards or num_partitions_for(total_bytes, target_bytes)
        coordinates = _scale_to_coordinates(stats.low, stats.high)
        points_df = points_df.withColumn("coordinates", coordinates)
        tree, leaf_shards = _build_kd_tree(
            points_df, len(dimensions), shards, total_bytes / shards
        )
    sharded_df = wrapped_df.withColumn("coordinates", coordinates).select(
        "row", "id_hash", constant_array(leaf_shards, "int")[tree.leaf()].alias("shard")
    )
    num_bands = num_partitions_for(
        max(_LEAST_BANDS, stats.rows // _ROWS_PER_BAND), shards
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return (
        _with_slots(sharded_df, num_bands)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def propagate_group_min(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Replace each of `columns` with its minimum within the group. The group key must not be null.

    Duplicate texts from different sources then have the same coordinates, and so the same shard.
    """
    group_min_df = df.groupBy(group_col).agg(
        *(F.min(name).alias(name) for name in columns)
    )
    return lookup(df.drop(*columns), group_min_df, group_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to `shard=N` partitions, with a sorted range of slots per file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy="shard")


def _build_kd_tree(
    points_df: DataFrame, num_dimensions: int, shards: int, shard_bytes: float
) -> tuple[_KdTree, list[int]]:
    """Split level by level until each leaf is one shard. An odd shard count shifts the split off the median."""
    tree, level = _KdTree(), [range(shards)]
    while len(level[0]) > 1:
        children = [
            (node[: (len(node) + 1) // 2], node[(len(node) + 1) // 2 :])
            for node in level
        ]
        routed_df = points_df.withColumn("node", tree.leaf())
        axes, left_bytes = [0] * len(level), {}
        bounding_boxes_df = routed_df.groupBy("node").agg(
            *_min_max_aggregates("coordinates", num_dimensions),
            F.sum("weight").alias("bytes"),
        )
        for box in bounding_boxes_df.collect():
            widths = [high - low for low, high in zip(box.low, box.high, strict=True)]
            axes[box.node] = widths.index(max(widths))
            if len(level[box.node]) > 1:
                left_bytes[box.node] = (
                    box.bytes * len(children[box.node][0]) / len(level[box.node])
                )
        keyed_df = routed_df.withColumn(
            "key", _key(constant_array(axes, "int")[col("node")])
        )
        tree.axes += axes
        tree.cuts += _weighted_medians(keyed_df, len(level), left_bytes, shard_bytes)
        level = [child for pair in children for child in pair]
    return tree, [leaf.start for leaf in level]


def _weighted_medians(
    keyed_df: DataFrame,
    num_nodes: int,
    left_bytes: dict[int, float],
    shard_bytes: float,
) -> list[int]:
    """Return each node's split key, with `left_bytes` below it. Nodes not in `left_bytes` route all rows left."""
    cuts = [1 << _KEY_BITS] * num_nodes
    pending = {node: (0, target) for node, target in left_bytes.items()}
    shift = _KEY_BITS
    for bits in _DIGIT_BITS:
        if not pending:
            break
        prefixes, targets = zip(
            *(pending.get(node, (None, None)) for node in range(num_nodes)), strict=True
        )
        candidates_df = keyed_df.filter(
            shiftright("key", shift) == constant_array(prefixes, "long")[col("node")]
        )
        shift -= bits
        pending = {}
        for median_bin in _find_median_bins(candidates_df, shift, targets).collect():
            is_single_group = (
                median_bin.first >> _ID_BITS == median_bin.last >> _ID_BITS
            )
            tolerance_bytes = (
                max(_GROUP_TOLERANCE * shard_bytes, median_bin.heaviest)
                if is_single_group
                else _TOLERANCE * shard_bytes
            )
            if (
                median_bin.first == median_bin.last
                or min(median_bin.short, median_bin.bytes - median_bin.short)
                <= tolerance_bytes
            ):
                cuts[median_bin.node] = (
                    median_bin.first
                    if median_bin.short < median_bin.bytes / 2
                    else median_bin.last + 1
                )
            else:
                pending[median_bin.node] = (median_bin.prefix, median_bin.short)
    return cuts


def _find_median_bins(
    keyed_df: DataFrame, shift: int, targets: Sequence[float | None]
) -> DataFrame:
    """Find the histogram bin where each node reaches its byte target. `short` is the bytes needed from that bin."""
    histogram_df = keyed_df.groupBy(
        "node", shiftright("key", shift).alias("prefix")
    ).agg(
        F.sum("weight").alias("bytes"),
        F.max("weight").alias("heaviest"),
        F.min("key").alias("first"),
        F.max("key").alias("last"),
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("node").orderBy("prefix")
    ) - col("bytes")
    remaining_bytes = constant_array(targets, "double")[col("node")] - preceding_bytes
    return histogram_df.withColumn("short", remaining_bytes).filter(
        "short > 0 AND short <= bytes"
    )


def _with_slots(sharded_df: DataFrame, num_bands: int) -> DataFrame:
    """Number each shard's rows in pseudo-random order, per hash bucket (`band`), so no task sorts a whole shard."""
    banded_df = sharded_df.withColumn("band", hash_bucket(num_bands, "id_hash"))
    band_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("band")
    ) - col("count")
    offsets_df = (
        banded_df.groupBy("shard", "band")
        .count()
        .select("shard", "band", band_offset.alias("start"))
    )
    index_in_band = (
        row_number().over(Window.partitionBy("shard", "band").orderBy("id_hash")) - 1
    )
    return banded_df.join(offsets_df, ["shard", "band"], "left").withColumn(
        "slot", col("start") + index_in_band
    )


def _dimension_to_double(dimension: Column, data_type) -> Column:
    if isinstance(data_type, NumericType):
        return when(
            F.abs(dimension.cast("double")) < float("inf"), dimension.cast("double")
        )
    return when(dimension.isNotNull(), xxhash64(dimension).cast("double"))


def _scale_to_coordinates(
    lows: Sequence[float | None], highs: Sequence[float | None]
) -> Column:
    """Min-max scale `measures` to integers that span the full range of the coordinate bits."""

    def scale_axis(axis: int, low: float | None, high: float | None) -> Column:
        fraction = (
            lit(0) if low == high else (col("measures")[axis] - low) / (high - low)
        )
        return coalesce(floor(fraction * ((1 << _COORDINATE_BITS) - 1)), lit(0))

    return array(*map(scale_axis, range(len(lows)), lows, highs))


def _key(axis: Column) -> Column:
    return (
        shiftleft(col("coordinates")[axis], _GROUP_BITS + _ID_BITS)
        + shiftleft(shiftrightunsigned("group_hash", 64 - _GROUP_BITS), _ID_BITS)
        + shiftrightunsigned("id_hash", 64 - _ID_BITS)
    )


def _min_max_aggregates(vector_col: str, num_dimensions: int) -> tuple[Column, Column]:
    components = [col(vector_col)[axis] for axis in range(num_dimensions)]
    return array(*map(F.min, components)).alias("low"), array(
        *map(F.max, components)
    ).alias("high")
