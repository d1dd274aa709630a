"""Tests for sharding: balance, locality, data skew and slot assignment."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm.queries import document_shards, read_table
from ledgerloom.llm.sharding import assign_shards, write_shards
from ledgerloom.sources.literals import create_dataframe
from tests.comparing import rows

INPUT_SCHEMA = "doc_id long, x double, y double, size long, text string"


def run_sharding(df, **kwargs):
    return assign_shards(df, [col("x"), col("y")], col("size"), col("text"), **kwargs)


def bytes_by_shard(sharded) -> Counter:
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for shard, slot, size in rows(sharded, "shard", "slot", "size"):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size or 0
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sizes


def test_grid_is_written_as_one_shard_per_quadrant(spark, tmp_path):
    grid_df = create_dataframe(
        spark,
        [(n, float(n % 32), float(n // 32), 10, str(n)) for n in range(1024)],
        INPUT_SCHEMA,
    )
    write_shards(run_sharding(grid_df, target_bytes=2560), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert bytes_by_shard(written_df) == dict.fromkeys(range(4), 2560)
    assert (
        len(
            {
                (shard, x // 16, y // 16)
                for shard, x, y in rows(written_df, "shard", "x", "y")
            }
        )
        == 4
    )


def test_splits_skewed_group_regardless_of_input_order_and_partitioning(spark):
    rng = random.Random(1)
    input_rows = [
        (n, rng.random(), rng.expovariate(1), rng.randrange(1, 200), str(n))
        for n in range(4000)
    ]
    input_rows += [(n, 0.5, 0.5, 100, "copy") for n in range(4000, 8000)]
    sharded = run_sharding(
        create_dataframe(spark, input_rows, INPUT_SCHEMA), shards=5
    ).toArrow()
    sizes = bytes_by_shard(sharded)
    assert sorted(sizes) == list(range(5))
    assert max(sizes.values()) < 1.04 * min(sizes.values())
    assert rows(
        run_sharding(
            create_dataframe(spark, input_rows[::-1], INPUT_SCHEMA).repartition(7),
            shards=5,
        )
    ) == rows(sharded)


def test_assigns_all_edge_case_rows_and_preserves_conflicting_columns(spark):
    inf = float("inf")
    input_rows = [
        (None,) * 5,
        (None,) * 5,
        (1, inf, 1.0, 0, ""),
        (2, inf - inf, 1.0, -5, "a"),
        (3, 2.0, 1.0, 10**12, "b"),
    ]
    extra_columns = {
        name: lit(name)
        for name in ("row", "weight", "node", "key", "band", "a.b", "shard", "slot")
    }
    df = create_dataframe(spark, input_rows, INPUT_SCHEMA).withColumns(extra_columns)
    sharded = run_sharding(df, shards=4).toArrow()
    assert set(bytes_by_shard(sharded)) <= set(range(4))
    passthrough_columns = ("doc_id", "size", "row", "weight", "a.b")
    assert rows(sharded, *passthrough_columns) == rows(df, *passthrough_columns)


def test_empty_input_returns_no_shards_and_sizing_argument_is_required(spark):
    assert run_sharding(create_dataframe(spark, [], INPUT_SCHEMA), shards=4).isEmpty()
    with pytest.raises(ValueError, match="either"):
        run_sharding(create_dataframe(spark, [], INPUT_SCHEMA))


def test_sample_shards_are_balanced_and_duplicates_are_colocated(spark, data_dir):
    root = str(data_dir / "sf0.1")
    sharded = document_shards(spark, root).toArrow()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in rows(read_table(spark, root, "documents"), "doc_id", "text")
    ]
    assert rows(sharded, "doc_id", "size", "text_crc32") == [
        (n, len(t) + 1, zlib.crc32(t)) for n, t in texts
    ]
    sizes = bytes_by_shard(sharded)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) < 1.05 * sizes.total() / 16
    assert (
        len(set(rows(sharded, "text_crc32", "shard")))
        <= len(set(rows(sharded, "text_crc32"))) + 1
    )
