"""PageRank over the directed graph of transfers between addresses."""

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from ledgerloom.graph.routes import (
    build_routes,
    node,
    index_vertices,
    send,
    with_endpoint_nodes,
)
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import ScratchDir, freeze

_POOL_ID = -1
_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, scratch: ScratchDir, iterations: int, damping: float
) -> DataFrame:
    """Compute each `vertex`'s PageRank `score` after `iterations`, given distinct `src` to `dst` edges.

    The teleport mass and the scores of dangling nodes are distributed uniformly. Both are collected in
    a virtual pool node that has an edge to every vertex. This avoids a global aggregate, so each
    iteration is just a join and a grouped sum.
    """
    edges = scratch.freeze(edges)
    vertices = index_vertices(edges, scratch)
    num_vertices, num_dangling = vertices.selectExpr(
        "count(*)", "count_if(out_degree = 0)"
    ).first()
    uniform_prob = 1 / max(num_vertices, 1)
    pool_node = node(lit(_POOL_ID), lit(num_vertices))
    routes = scratch.freeze(
        build_routes(_links(edges, vertices, pool_node, uniform_prob, damping))
    )

    initial_scores = vertices.select("node", lit(uniform_prob).alias("amount"))
    initial_scores = initial_scores.union(
        edges.sparkSession.range(1).select(pool_node, lit(num_dangling * uniform_prob))
    )
    scores = initial_scores.select("node.*", "amount")
    amount = col("amount")
    amount_with_teleport = when(
        col("id") == _POOL_ID, 1 - damping + damping * amount
    ).otherwise(amount)
    for iteration_batch in batched(range(iterations), _ITERATIONS_PER_CHECKPOINT):
        for _ in iteration_batch:
            scores = send(scores.withColumn("amount", amount_with_teleport), routes)
        scores = scratch.freeze(scores)
    scored_vertices = vertices.select("*", "node.id").join(scores, "id")
    return scored_vertices.select(
        "vertex", amount.alias("score"), "in_degree", "out_degree"
    )


def _links(
    edges: DataFrame,
    vertices: DataFrame,
    pool_node: Column,
    uniform_prob: float,
    damping: float,
) -> DataFrame:
    """Build the weighted edges, including the pool's. Edges into a dangling node are copied to the pool."""
    graph_edges = with_endpoint_nodes(edges, vertices).select(
        "sender",
        "recipient",
        "recipient_degree",
        (damping / col("sender_degree")).alias("weight"),
    )
    weighted_edges = graph_edges.union(
        vertices.select(pool_node, "node", "out_degree", lit(uniform_prob))
    )
    # A zero-weight self-loop keeps the pool and its teleport mass from being dropped when there are no dangling nodes.
    weighted_edges = weighted_edges.union(
        edges.sparkSession.range(1).select(pool_node, pool_node, lit(1), lit(0.0))
    )
    recipients = when(col("recipient_degree") == 0, array("recipient", pool_node))
    return (
        weighted_edges.withColumn(
            "recipient", explode(recipients.otherwise(array("recipient")))
        )
        .groupBy("sender", "recipient")
        .agg(F.sum("weight").alias("weight"))
    )


def address_pagerank(
    spark: SparkSession, root: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each address's PageRank, which is high if it receives from high-ranking addresses.

    The scores sum to 1.
    """
    with ScratchDir(spark) as scratch:
        scores = pagerank(Ledger(spark, root).contacts(), scratch, iterations, damping)
        return freeze(scores.withColumnRenamed("vertex", "address"))
