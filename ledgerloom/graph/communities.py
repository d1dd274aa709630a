"""Community detection by greedy modularity optimisation.

As in the Louvain method (Blondel et al., "Fast unfolding of communities in large networks", 2008), two
steps alternate: merging whole communities and moving individual vertices, each to maximise modularity
gain. Plain label propagation is unsuitable because a single exchange's label would spread across the
whole graph; modularity discounts the edges that a hub is expected to have by chance.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from ledgerloom.functions.hex_text import pack_hex_columns, unpack_hex_columns
from ledgerloom.graph.adjacency import Adjacency
from ledgerloom.graph.components import (
    compose_labellings,
    connected_components,
    relabel,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import ScratchDir, freeze

_DEFAULT_MIN_GAIN = 0.001
_ENDPOINT_COLUMNS = ("from_address", "to_address")


def detect_communities(
    full_graph: Adjacency, scratch: ScratchDir, min_gain: float = _DEFAULT_MIN_GAIN
) -> DataFrame:
    """Return the graph's vertices, each with its community `label`.

    Each level runs one merge and one move step, then contracts its communities into the vertices of the
    next level, so the graph shrinks quickly. A final refinement phase moves the original vertices. Both
    phases stop when a pass improves modularity by a relative gain of at most `min_gain`.
    """
    graph = full_graph
    level_labels = []
    prev_modularity = -math.inf
    while total_weight := full_graph.total_weight:
        merged = scratch.freeze(_merge_mutual_neighbours(graph, scratch))
        members = _move_vertices(graph, merged, len(level_labels) + 1, scratch)
        graph = Adjacency.of(_contract_graph(graph, members, scratch), scratch)
        modularity_term = (
            f"(loops - double(degree) * degree / {total_weight}) / {total_weight}"
        )
        (modularity,) = graph.vertices.agg(F.sum(expr(modularity_term))).first()
        if modularity > prev_modularity:
            level_labels.append(members.select("vertex", "label"))
        if modularity - prev_modularity <= min_gain * abs(modularity):
            return _refine_communities(
                full_graph, compose_labellings(level_labels), min_gain, scratch
            )
        prev_modularity = modularity
    return _singleton_communities(full_graph)


def _singleton_communities(graph: Adjacency) -> DataFrame:
    return graph.vertices.withColumn("label", col("vertex"))


def _contract_graph(
    graph: Adjacency, members: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the edges between communities in both directions. Only one direction is checkpointed."""

    def to_canonical_edges(label_weights: DataFrame) -> DataFrame:
        weight_expr = "tied + IF(home = label, loops, 0) AS weight"
        return label_weights.filter("home <= label").selectExpr(
            "home AS src", "label AS dst", weight_expr
        )

    edges = graph.survey(
        members, members.withColumn("volume", lit(0)), to_canonical_edges
    )
    return _symmetrize_edges(
        scratch.freeze(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.filter("src != dst").selectExpr("dst AS src", "src AS dst", "weight")
    )


def _merge_mutual_neighbours(graph: Adjacency, scratch: ScratchDir) -> DataFrame:
    """Match each vertex to the neighbour with the highest modularity gain, or to itself if there is no gain.

    Each mutually matched pair forms a community, together with all vertices matched to either of them.
    """
    # Break ties with a tiny hash-based jitter that is the same for both endpoints.
    gain_expr = f"tied - double(degree) * volume / {graph.total_weight} + 1e-16 * hash(vertex ^ label)"
    best_partner = expr(f"max_by(label, IF(home = label, 0, {gain_expr})) AS partner")
    singletons = _singleton_communities(graph)
    vertex_labels = singletons.withColumn("volume", col("degree"))
    matches = scratch.freeze(
        graph.survey(
            singletons,
            vertex_labels,
            lambda df: df.groupBy(*graph.vertices.columns).agg(best_partner),
        )
    )
    two_hop_matches = lookup(
        matches,
        matches.selectExpr("vertex AS partner", "partner AS further"),
        "partner",
    )
    return two_hop_matches.selectExpr(
        *graph.vertices.columns, "least(partner, further) AS label"
    )


def _move_vertices(
    graph: Adjacency, members: DataFrame, step: int, scratch: ScratchDir
) -> DataFrame:
    """Return each vertex with its highest-gain `label` and its `modularity` contribution before the move.

    A random 20% of vertices keep their label, because neighbours that all move at once just swap labels.
    """
    vertex_columns = graph.vertices.columns
    total_weight = graph.total_weight
    can_move = f"xxhash64(vertex, 'step {step}') % 5 != 0"
    gain_expr = f"tied - degree / {total_weight} * (volume - IF(home = label, degree, 0)) + 1e-16 * hash(vertex, label)"
    modularity_term = f"IF(home = label, tied - degree / {total_weight} * volume, 0)"

    def select_best_label(label_weights: DataFrame) -> DataFrame:
        return (
            label_weights.filter(f"home = label OR {can_move}")
            .groupBy(*vertex_columns)
            .agg(
                expr(f"max_by(label, {gain_expr}) AS label"),
                expr(f"sum({modularity_term}) / {total_weight} AS modularity"),
            )
        )

    volumes = scratch.freeze(
        members.groupBy("label").agg(F.sum("degree").alias("volume"))
    )
    return scratch.freeze(
        graph.survey(members, lookup(members, volumes, "label"), select_best_label)
    )


def _refine_communities(
    graph: Adjacency, labels: DataFrame, min_gain: float, scratch: ScratchDir
) -> DataFrame:
    members = best_members = scratch.freeze(
        relabel(_singleton_communities(graph), labels, "label")
    )
    prev_modularity = -math.inf
    for step in count():
        next_members = _move_vertices(graph, members, -step, scratch)
        (modularity,) = next_members.agg(F.sum("modularity")).first()
        if modularity > prev_modularity:
            best_members = members
        if modularity - prev_modularity <= min_gain * abs(modularity):
            break
        members = next_members
        prev_modularity = modularity
    return best_members


def address_communities(
    spark: SparkSession, root: str, min_gain: float = _DEFAULT_MIN_GAIN
) -> DataFrame:
    """Find communities of addresses in the largest component that transact mostly with each other.

    Edges are weighted by the number of transactions between two addresses. Each `community` is identified
    by its smallest address. `internal_share` is the fraction of an address's transactions that stay within
    its community, and `community_internal_share` is the same fraction across all members.
    """
    ledger = Ledger(spark, root)
    with ScratchDir(spark) as scratch:
        endpoints = ledger.transaction_deliveries().select(
            explode(array(*_ENDPOINT_COLUMNS)).alias("address")
        )
        distinct_addresses = scratch.freeze(
            unpack_hex_columns(
                pack_hex_columns(endpoints.dropna(), ["address"]).distinct(),
                ["address"],
            )
        )
        to_vertex_id = _find_collision_free_hash(distinct_addresses)
        endpoint_ids = list(map(to_vertex_id, _ENDPOINT_COLUMNS))
        edges = scratch.freeze(
            ledger.transactions(*_ENDPOINT_COLUMNS)
            .filter("from_address != to_address")
            .groupBy(
                least(*endpoint_ids).alias("src"), greatest(*endpoint_ids).alias("dst")
            )
            .agg(F.count("*").alias("weight"))
        )
        with Adjacency.of(_symmetrize_edges(edges), scratch).cached() as graph:
            members = detect_communities(graph, scratch, min_gain)
            vertex_stats = scratch.freeze(
                graph.survey(
                    members,
                    members.withColumn("volume", lit(0)),
                    _summarise_neighbourhoods,
                )
            )
        address_stats = vertex_stats.join(
            distinct_addresses.withColumn("vertex", to_vertex_id("address")), "vertex"
        )
        address_stats = scratch.freeze(address_stats.drop("vertex", "nearby"))
        community_edges = scratch.freeze(
            vertex_stats.selectExpr("label AS src", "explode(nearby) AS dst").distinct()
        )
        communities = address_stats.groupBy("label").agg(
            F.min("address").alias("community"),
            F.count("*").alias("community_size"),
            (F.sum("inside") / F.sum("transactions")).alias("community_internal_share"),
        )
        enriched_addresses = lookup(
            address_stats,
            _filter_to_largest_component(communities, community_edges, scratch),
            "label",
        )
        return freeze(
            enriched_addresses.selectExpr(
                "address",
                "community",
                "community_size",
                "transactions",
                "inside / transactions AS internal_share",
                "community_internal_share",
            )
        )


def _find_collision_free_hash(addresses: DataFrame) -> Callable[[str], Column]:
    """Return a 64-bit hash function that is unique for every `address`, salted only if there is a collision."""

    def salted_hash(num_salts: int, column: str) -> Column:
        return xxhash64(column, *[lit(0)] * num_salts)

    candidates = (partial(salted_hash, num_salts) for num_salts in count())
    return next(
        hash_fn
        for hash_fn in candidates
        if addresses.groupBy(hash_fn("address")).count().filter("count > 1").isEmpty()
    )


def _summarise_neighbourhoods(label_weights: DataFrame) -> DataFrame:
    """Return each vertex with its intra-community weight (`inside`) and adjacent labels >= its own (`nearby`)."""
    return (
        label_weights.groupBy("number", "vertex", "home", "degree")
        .agg(
            expr("sum(IF(home = label, tied, 0)) AS inside"),
            expr("collect_list(IF(home <= label, label, NULL)) AS nearby"),
        )
        .selectExpr(
            "vertex", "home AS label", "degree AS transactions", "inside", "nearby"
        )
    )


def _filter_to_largest_component(
    communities: DataFrame, edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Keep the communities in the connected component with the most addresses.

    No community spans two components, so components are computed on the smaller community graph.
    """
    components = connected_components(edges, scratch).toDF("label", "component")
    community_components = scratch.freeze(communities.join(components, "label"))
    largest_component = (
        community_components.groupBy("component")
        .agg(
            F.sum("community_size").alias("addresses"), F.min("community").alias("name")
        )
        .orderBy(desc("addresses"), "name")
        .limit(1)
    )
    return community_components.join(largest_component, "component", "semi")
