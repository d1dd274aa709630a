"""Find connected components of group members under a pairwise predicate, without materialising the pairs.

Pairs are compared within tiles of bounded size. Each tile skips pairs that are already connected and
emits a spanning forest, so its output is never larger than its input.

A small group forms a single tile. A larger group is first hash-partitioned into tiles twice, with
different salts, which connects a large cluster of near-duplicates in linear time. Members outside the
group's largest component are then compared with all others, block by block, so no edge is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ledgerloom.graph.components import connected_components, relabel
from ledgerloom.graph.kernels import min_component_labels
from ledgerloom.llm import ragged
from ledgerloom.llm.chunks import chunk_slices
from ledgerloom.llm.dedup.minhash import PairPredicate
from ledgerloom.llm.frames import hash_bucket
from ledgerloom.operators.joins import lookup
from ledgerloom.storage import ScratchDir

TestMaker = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]


@dataclass(frozen=True)
class TiledComparison:
    """Pairwise comparison of vertices within groups, in tiles of bounded size.

    `payloads` has one row per `vertex`, with its `weight` and the columns the predicate reads.
    `make_test` builds the predicate from rows sorted by tile and the tile lengths. A block has a total
    weight of about `block_weight`, a tile holds at most two blocks, and a task processes about
    `batch_weight` at a time.
    """

    payloads: DataFrame
    make_test: TestMaker
    block_weight: int
    batch_weight: int
    scratch: ScratchDir

    def components(self, members: DataFrame) -> DataFrame:
        """Given `group`, `vertex` and `weight` rows, return each connected `vertex` with its component `label`."""
        block_counts = (
            members.groupBy("group")
            .agg(
                count("*").alias("members"),
                ceil(F.sum("weight") / self.block_weight).alias("blocks"),
            )
            .filter("members > 1")
            .drop("members")
        )
        sized_members = self.scratch.freeze(
            lookup(members, block_counts, "group")
        ).withColumn("label", col("vertex"))
        edges = self._links(_hash_partitioned_tiles(sized_members))
        labels = connected_components(edges, self.scratch)
        large_group_members = sized_members.filter("blocks > 1")
        if large_group_members.isEmpty():
            return labels
        labelled_members = self.scratch.freeze(
            relabel(large_group_members, labels, "label")
        )
        cross_block_edges = self._links(
            _cross_block_tiles(labelled_members, self.block_weight)
        )
        if cross_block_edges.isEmpty():
            return labels
        return connected_components(cross_block_edges.union(labels), self.scratch)

    def _links(self, tiles: DataFrame) -> DataFrame:
        make_predicate = self.make_test
        batch_weight = self.batch_weight

        def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_tile(batches, batch_weight):
                yield _spanning_forest(batch, make_predicate)

        with_payloads = lookup(
            tiles.select("group", "tile", "vertex", "label"), self.payloads, "vertex"
        )
        partitioned = (
            with_payloads.drop("vertex")
            .repartition("group", "tile")
            .sortWithinPartitions("group", "tile")
        )
        return self.scratch.freeze(
            partitioned.mapInArrow(find_edges, "src long, dst long").distinct()
        )


def _hash_partitioned_tiles(members: DataFrame) -> DataFrame:
    num_blocks = col("blocks")
    salted = members.withColumn(
        "deal", explode(sequence(lit(0), (num_blocks > 1).cast("int")))
    )
    return salted.withColumn(
        "tile",
        col("deal") * num_blocks + hash_bucket(num_blocks, "vertex", "group", "deal"),
    )


def _cross_block_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build a tile for each pair of blocks in a group where at least one is outside the largest component."""
    disconnected_groups = (
        members.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(struct("weight", "label")).alias("core"),
            F.sum("weight").alias("total"),
        )
        .filter("total > core.weight")
        .select(
            "group",
            col("core.label").alias("core_label"),
            ceil((col("total") - col("core.weight")) / block_weight).alias(
                "outer_blocks"
            ),
            ceil(col("core.weight") / block_weight).alias("core_blocks"),
        )
    )
    in_core = col("label") == col("core_label")
    num_outer = col("outer_blocks")
    num_core = col("core_blocks")
    block_id = when(in_core, num_outer + hash_bucket(num_core, "vertex")).otherwise(
        hash_bucket(num_outer, "vertex")
    )
    other_block_ids = sequence(
        lit(0), when(in_core, num_outer).otherwise(num_outer + num_core) - 1
    )
    block_pairs = lookup(members, disconnected_groups, "group").select(
        "*", block_id.alias("own"), explode(other_block_ids).alias("other")
    )
    tile_id = least("own", "other") * (num_outer + num_core) + greatest("own", "other")
    return block_pairs.filter("own != other").withColumn("tile", tile_id)


def _tile_lengths(batch: pa.RecordBatch) -> np.ndarray:
    return ragged.run_lengths(batch["group"].to_numpy(), batch["tile"].to_numpy())


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], batch_weight: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows at tile boundaries, so that no tile spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        lengths = _tile_lengths(rows)
        offsets = ragged.offsets(lengths)
        tile_slices = chunk_slices(
            ragged.row_sums(rows["weight"].to_numpy(), lengths), batch_weight
        )
        chunks = [
            rows[offsets[tile_slice.start] : offsets[tile_slice.stop]]
            for tile_slice in tile_slices
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _spanning_forest(
    batch: pa.RecordBatch, make_predicate: TestMaker
) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the labels.

    At step d, each row of a tile that is not yet fully connected is compared with the row d positions later.
    """
    lengths = _tile_lengths(batch)
    predicate = make_predicate(batch, lengths)
    offsets = ragged.offsets(lengths)
    starts = offsets[:-1]
    ends = np.repeat(offsets[1:], lengths)
    labels, node_ids = np.unique(batch["label"].to_numpy(), return_inverse=True)
    root = np.arange(len(labels))
    component = node_ids
    left = np.arange(len(batch))
    for step in range(1, lengths.max()):
        left = left[left + step < ends[left]]
        candidates = left[component[left] != component[left + step]]
        matches = (
            candidates[predicate(candidates, candidates + step)]
            if len(candidates)
            else candidates
        )
        if len(matches):
            root = min_component_labels(
                len(labels), component[matches], component[matches + step]
            )[root]
            component = root[node_ids]
            is_disconnected = np.minimum.reduceat(
                component, starts
            ) < np.maximum.reduceat(component, starts)
            left = left[np.repeat(is_disconnected, lengths)[left]]
    non_roots = np.flatnonzero(root != np.arange(len(labels)))
    return pa.record_batch({"src": labels[non_roots], "dst": labels[root[non_roots]]})
