"""Connected components, computed by contracting the graph until no edges remain.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018):
vertices are ranked randomly and merged into the lowest-ranked nearby vertex. Each step removes a constant
fraction of the vertices, so even a long path takes only O(log n) steps, on progressively smaller graphs.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by

from ledgerloom.graph.kernels import elect_leaders
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import ScratchDir, freeze


def relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each vertex in `column` with its `label` from `labels`, leaving unmatched vertices unchanged."""
    label_mapping = labels.selectExpr(f"vertex AS {column}", "label AS _renamed")
    joined = lookup(df, label_mapping, column, "left")
    return joined.withColumn(column, coalesce("_renamed", column)).select(*df.columns)


def compose_labellings(labellings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive label mappings into one, joining the later, smaller mappings first."""
    labels = labellings[-1]
    for earlier_labels in reversed(labellings[:-1]):
        labels = relabel(earlier_labels, labels, "label")
    return labels


def iter_contractions(
    edges: DataFrame, scratch: ScratchDir, edges_per_task: int
) -> Iterator[DataFrame]:
    """Yield one mapping per contraction step, from each remaining `vertex` to the `label` it merges into."""
    vertex_type = edges.schema["src"].dataType.simpleString()
    candidate_schema = f"vertex {vertex_type}, leader {vertex_type}, leader_rank bigint"
    elect_local_leaders = partial(elect_leaders, edges_per_piece=edges_per_task)
    for step in count():
        num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        rank_exprs = (
            f"xxhash64({endpoint}, 'step {step}') AS {endpoint}_rank"
            for endpoint in ("src", "dst")
        )
        candidates = (
            edges.coalesce(num_tasks)
            .selectExpr("src", "dst", *rank_exprs)
            .mapInArrow(elect_local_leaders, candidate_schema)
        )
        if num_tasks == 1:
            yield scratch.freeze(candidates.selectExpr("vertex", "leader AS label"))
            return
        labels = scratch.freeze(
            candidates.groupBy("vertex").agg(
                min_by("leader", "leader_rank").alias("label")
            )
        )
        yield labels
        contracted_edges = relabel(relabel(edges, labels, "src"), labels, "dst").filter(
            "src != dst"
        )
        canonical_edges = contracted_edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges = scratch.freeze(canonical_edges.distinct())


def connected_components(
    edges: DataFrame, scratch: ScratchDir, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each `vertex` in a `src`/`dst` edge list with a `label` that identifies its component.

    The label is one of the component's vertices. `edges` is read several times, so checkpoint it first.
    """
    return compose_labellings(list(iter_contractions(edges, scratch, edges_per_task)))


def address_components(spark: SparkSession, root: str) -> DataFrame:
    """Find the connected components of the transaction graph, each identified by its smallest address.

    Small components are isolated groups of addresses that transact only with each other.
    """
    with ScratchDir(spark) as scratch:
        labels = connected_components(
            scratch.freeze(Ledger(spark, root).contacts()), scratch
        )
        components = labels.groupBy("label").agg(
            F.min("vertex").alias("component"), F.count("*").alias("component_size")
        )
        vertex_components = lookup(labels, components, "label")
        return freeze(
            vertex_components.selectExpr(
                "vertex AS address", "component", "component_size"
            )
        )
