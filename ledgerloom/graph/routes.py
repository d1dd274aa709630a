"""Sharded adjacency lists for iterative message passing.

Vertices get integer ids, so each step shuffles 8 bytes instead of an address. To limit skew, a high-degree
vertex's edges are split into bounded shards across tasks, and its amount is replicated to each shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    monotonically_increasing_id,
    pmod,
    struct,
)

from ledgerloom.operators.joins import lookup
from ledgerloom.storage import ScratchDir

_EDGES_PER_SHARD = 10_000


def node(number: Column, out_degree: Column) -> Column:
    """Build the vertex struct stored on edges: its `id` and the number of `shards` for its outgoing edges."""
    num_shards = floor(out_degree / _EDGES_PER_SHARD) + 1
    return struct(
        number.cast("bigint").alias("id"), num_shards.cast("int").alias("shards")
    )


def index_vertices(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each distinct `vertex` in `src` or `dst`, with its degrees and `node` struct."""
    # Materialize immediately: the ids are nondeterministic and could change if a lost task is recomputed.
    return scratch.freeze(
        edges.selectExpr(
            "stack(2, src, 0L, 1L, dst, 1L, 0L) AS (vertex, in_degree, out_degree)"
        )
        .groupBy("vertex")
        .agg(
            F.sum("in_degree").alias("in_degree"),
            F.sum("out_degree").alias("out_degree"),
        )
        .withColumn("node", node(monotonically_increasing_id(), col("out_degree")))
    )


def with_endpoint_nodes(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Replace `src` and `dst` with `sender` and `recipient` node structs, and add the out-degree of each."""
    for join_key, role in (("src", "sender"), ("dst", "recipient")):
        endpoints = vertices.select("vertex", "node", "out_degree").toDF(
            join_key, role, f"{role}_degree"
        )
        edges = lookup(edges, endpoints, join_key).drop(join_key)
    return edges


def build_routes(edges: DataFrame, *by: str) -> DataFrame:
    """Build adjacency lists: one row per shard of a `sender`, listing each `recipient` with its `weight`."""
    shard = pmod(F.hash("recipient.id"), "sender.shards").alias("shard")
    targets = collect_list(struct("recipient.id", "recipient.shards", "weight"))
    return edges.groupBy(*by, "sender.id", shard).agg(targets.alias("targets"))


def send(amounts: DataFrame, routes: DataFrame, keep: bool = False) -> DataFrame:
    """Run one message-passing step, summing the weighted `amount` received by each node (`id`, `shards`).

    With `keep`, the sum is added to the node's existing amount. `amounts` is referenced only once, so
    the query plan grows linearly when steps are chained.
    """
    targets_expr = "targets"
    if keep:
        self_loop_expr = (
            "IF(shard = 0, array(struct(id, shards, 1D AS weight)), array())"
        )
        targets_expr = f"concat(coalesce(targets, array()), {self_loop_expr})"
    return (
        amounts.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
        .join(routes, ["id", "shard"], "left" if keep else "inner")
        .selectExpr("amount", f"inline({targets_expr})")
        .groupBy("id", "shards")
        .agg(F.sum(col("amount") * col("weight")).alias("amount"))
    )
