"""Find roots and ancestors in trees of any depth in a logarithmic number of steps, using pointer jumping."""

from pyspark.sql import DataFrame

from ledgerloom.graph.kernels import POINTER_SCHEMA, shortcut
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.reshape import union_all
from ledgerloom.storage import ScratchDir

# Three jumps over the same pointer table quadruple the pointer length with only one checkpoint write.
_JUMPS_PER_CHECKPOINT = 3


def find_roots(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each `node` of a forest with its `root` and `depth`.

    `edges` has one row per `node`; `parent` references another node, or is null for a root.
    """
    pointers = edges.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS arrived",
    )
    return _jump_to_roots(pointers, scratch)


def find_roots_of_chains(
    edges: DataFrame, height_column: str, scratch: ScratchDir
) -> DataFrame:
    """Find roots like `find_roots`, optimised for very deep trees where parent and child heights are close.

    After sorting by height, most edges fall within one Arrow batch and are resolved locally. Only the
    few remaining pointer targets (roots and batch entry points) need distributed pointer jumping.
    """
    sorted_edges = edges.repartitionByRange(height_column, "node").sortWithinPartitions(
        height_column
    )
    compressed_paths = sorted_edges.select("node", "parent").mapInArrow(
        shortcut, POINTER_SCHEMA
    )
    pointers = scratch.freeze(compressed_paths)
    targets = pointers.join(
        pointers.selectExpr("root AS node").distinct(), "node", "semi"
    )
    target_roots = _jump_to_roots(targets, scratch).toDF("root", "further", "more")
    resolved = lookup(pointers, target_roots, "root")
    return resolved.selectExpr("node", "further AS root", "depth + more AS depth")


def with_ancestors(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the given nodes and all ancestors reachable along `node` to `parent` edges."""
    pointers = edges.filter("parent IS NOT NULL").select("node", "parent")
    while not pointers.isEmpty():
        ancestors = pointers.join(nodes, "node", "semi").selectExpr("parent AS node")
        nodes = scratch.freeze(nodes.unionByName(ancestors).distinct())
        doubled_pointers = lookup(
            pointers,
            pointers.selectExpr("node AS parent", "parent AS further"),
            "parent",
        )
        pointers = scratch.freeze(
            doubled_pointers.selectExpr("node", "further AS parent")
        )
    return nodes.distinct()


def _jump_to_roots(pointers: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Advance pointers until all reach a root (`arrived`). Resolved pointers are not checkpointed again.

    Every pointer target must have a pointer of its own, and each root must point to itself.
    """
    pointers = scratch.freeze(pointers)
    resolved_dfs = []
    while not (unresolved := pointers.filter("NOT arrived")).isEmpty():
        next_hops = union_all([*resolved_dfs, pointers]).selectExpr(
            "node AS root", "root AS further", "depth AS more", "arrived AS arrives"
        )
        resolved_dfs.append(pointers.filter("arrived"))
        for _ in range(_JUMPS_PER_CHECKPOINT):
            unresolved = lookup(unresolved, next_hops, "root").selectExpr(
                "node", "further AS root", "depth + more AS depth", "arrives AS arrived"
            )
        pointers = scratch.freeze(unresolved)
    return union_all([*resolved_dfs, pointers]).drop("arrived")
