"""Adjacency lists for an undirected graph, optimised for repeatedly aggregating neighbour labels.

Neighbours are stored as arrays of compact integer IDs, so an edge costs a few bytes in a shuffle instead
of a row. To handle skew, a hub's edges are split into bounded shards and its incoming messages are
pre-aggregated before the shuffle.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from ledgerloom.operators.joins import lookup
from ledgerloom.storage import ScratchDir

_TIES_PER_SHARD = 10_000
_EDGES_PER_TASK = 250_000


@dataclass(frozen=True)
class Adjacency:
    """A weighted, undirected graph stored as sharded adjacency lists.

    `vertices` has one row per `vertex`, with its weighted `degree`, self-loop weight (`loops`), compact
    ID (`number`) and shard count (`shards`). A hub is a vertex with multiple shards and has a negative ID.
    `lists` has one row per shard, and `ties` is the number of directed edges.
    """

    vertices: DataFrame
    lists: DataFrame
    ties: int
    total_weight: int
    has_hubs: bool

    @classmethod
    def of(cls, edges: DataFrame, scratch: ScratchDir) -> Self:
        """Build the graph from an edge list with bigint `src`, `dst` and `weight` columns.

        `edges` must be materialised and contain every edge in both directions.
        """
        # Checkpoint immediately: the generated IDs could change if a lost task were recomputed.
        vertex_stats = scratch.freeze(
            edges.groupBy(col("src").alias("vertex"))
            .agg(
                F.sum("weight").alias("degree"),
                expr("sum(IF(src = dst, weight, 0)) AS loops"),
                count("*").alias("ties"),
            )
            .withColumn("shards", expr(f"int(ties div {_TIES_PER_SHARD}) + 1"))
            .selectExpr(
                "*",
                "spark_partition_id() AS task",
                f"monotonically_increasing_id() % {2**33} AS place",
            )
        )
        agg_exprs = (
            "sum(ties)",
            "sum(degree)",
            "count_if(shards > 1)",
            "max(task) + 1",
            "max(place) + 1",
        )
        num_edges, total_weight, num_hubs, num_partitions, max_rows = (
            value or 0 for value in vertex_stats.selectExpr(*agg_exprs).first()
        )
        index = (col("place") * num_partitions + col("task")).cast(
            "int" if num_partitions * max_rows < 2**31 else "bigint"
        )
        compact_id = when(col("shards") > 1, -1 - index).otherwise(index)
        vertices = vertex_stats.withColumn("number", compact_id).drop(
            "ties", "task", "place"
        )

        dst_ids = vertices.selectExpr("vertex AS dst", "number").hint("shuffle_hash")
        neighbours = lookup(edges.filter("src != dst"), dst_ids, "dst").selectExpr(
            "src AS vertex", "number", "weight"
        )
        # Add a zero-weight self-loop so that each vertex also receives its own label.
        neighbours = neighbours.union(vertices.selectExpr("vertex", "number", "0L"))
        if num_hubs:
            hub_shard_counts = scratch.freeze(
                vertices.filter("shards > 1").select("vertex", "shards")
            )
            neighbours = lookup(neighbours, hub_shard_counts, "vertex", "left")
        shard = expr("coalesce(pmod(hash(number), shards), 0)") if num_hubs else lit(0)
        adjacency_lists = (
            neighbours.withColumn("shard", shard)
            .repartition("vertex", "shard")
            .groupBy("vertex", "shard")
            .agg(expr("sort_array(collect_list(struct(weight, number))) AS ties"))
            .select("vertex", "shard", "ties.number", "ties.weight")
        )
        return cls(
            vertices,
            scratch.freeze(adjacency_lists),
            num_edges,
            total_weight,
            num_hubs > 0,
        )

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Yield the graph with its adjacency lists partitioned and cached, so `survey` shuffles only labels.

        Partitions lost with an executor are recomputed from the checkpointed lists.
        """
        cached_lists = self.lists.repartition(
            self.ties // _EDGES_PER_TASK + 1, "vertex", "shard"
        ).persist()
        try:
            cached_lists.count()
            yield replace(self, lists=cached_lists)
        finally:
            cached_lists.unpersist()

    def survey(
        self,
        members: DataFrame,
        vertex_labels: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Send each vertex's label to itself and its neighbours, then apply `aggregate` to the totals.

        `members` and `vertex_labels` must both contain all vertices. `aggregate` receives one row per vertex
        and received label, containing the `label` and its `volume` from `vertex_labels`, the edge weight to
        that label excluding self-loops (`tied`), and the vertex's columns from `members`, with its own label
        renamed to `home`. It may be called separately for hubs. Grouping by `number` needs no extra shuffle.
        """
        senders = vertex_labels.selectExpr(
            "vertex", "explode(sequence(0, shards - 1)) AS shard", "label", "volume"
        )
        labelled_lists = self.lists.join(
            senders.hint("shuffle_hash"), ["vertex", "shard"]
        )
        # Sort by label so that consecutive messages differ in only a few bytes and compress well.
        messages = labelled_lists.sortWithinPartitions("label").selectExpr(
            "label", "volume", "inline(arrays_zip(weight, number))"
        )
        receivers = members.withColumnRenamed("label", "home").hint("shuffle_hash")

        def sum_weights(df: DataFrame) -> DataFrame:
            return df.groupBy("number", "label", "volume").agg(
                F.sum("weight").alias("tied")
            )

        non_hub_result = aggregate(
            sum_weights(messages.filter("number >= 0").repartition("number")).join(
                receivers, "number"
            )
        )
        if not self.has_hubs:
            return non_hub_result
        return non_hub_result.union(
            aggregate(
                lookup(sum_weights(messages.filter("number < 0")), receivers, "number")
            )
        )
