"""Lineage of blocks through their parents, and of addresses through their first funders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from ledgerloom.graph.forest import find_roots, find_roots_of_chains, with_ancestors
from ledgerloom.operators.joins import lookup
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import ScratchDir, freeze


def main_chain_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Return each block's tree and its distance from that tree's main branch.

    A block is linked to its parent only if the parent's height is exactly one lower, so a missing block
    starts a new tree. The main branch ends at the tip: the highest block, with ties broken by smallest hash.
    """
    with ScratchDir(spark) as scratch:
        blocks = (
            Ledger(spark, root)
            .blocks("number", "parent_hash")
            .filter("number IS NOT NULL")
        )
        parent_heights = blocks.selectExpr(
            "hash AS parent_hash", "number AS parent_number"
        )
        parent_links = scratch.freeze(
            lookup(blocks, parent_heights, "parent_hash", "left").selectExpr(
                "hash AS node",
                "number",
                "IF(try_add(parent_number, 1) = number, parent_hash, NULL) AS parent",
            )
        )
        trees = scratch.freeze(
            parent_links.join(
                find_roots_of_chains(parent_links, "number", scratch), "node"
            )
        )
        tip = F.min(struct(-col("depth"), "node"))["node"]
        tips = trees.groupBy("root").agg(tip.alias("tip"))
        resolved = lookup(trees, tips, "root").join(
            _side_branch_depths(trees, tips, scratch), "node", "left"
        )
        return freeze(
            resolved.selectExpr(
                "node AS hash",
                "number",
                "root AS root_hash",
                "tip AS tip_hash",
                "side_depth IS NULL AS on_main_branch",
                "coalesce(side_depth, 0) AS side_depth",
            )
        )


def _side_branch_depths(
    trees: DataFrame, tips: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the side-branch blocks with their distance from the main branch.

    The main branch covers every height of its tree, so the only block at a height must be on it. Only the
    few blocks at forked heights need traversal, starting from the tips and the parents of unforked blocks.
    """
    level_keys = ["root", "depth"]
    forked_levels = trees.groupBy(*level_keys).count().filter("count > 1")
    fork_blocks = scratch.freeze(
        lookup(trees, forked_levels, level_keys, "semi").select("node", "parent")
    )
    main_parents = lookup(trees, forked_levels, level_keys, "anti").selectExpr(
        "parent AS node"
    )
    seeds = fork_blocks.join(
        main_parents.unionByName(tips.selectExpr("tip AS node")), "node", "semi"
    )
    side_blocks = fork_blocks.join(
        with_ancestors(seeds.select("node"), fork_blocks, scratch), "node", "anti"
    )

    side_parents = side_blocks.selectExpr("node AS parent", "node AS side_parent")
    side_links = lookup(side_blocks, side_parents, "parent", "left").selectExpr(
        "node", "side_parent AS parent"
    )
    return find_roots(side_links, scratch).selectExpr("node", "depth + 1 AS side_depth")


def first_funder_roots(spark: SparkSession, root: str) -> DataFrame:
    """Return each address's first funder and the root of its chain of first funders.

    A funder is followed only if it was itself funded strictly earlier, or was never funded, which
    prevents cycles. `family_size` is the number of addresses that share the same root.
    """
    funding_expr = "struct(block_timestamp, hash, from_address)"
    with ScratchDir(spark) as scratch:
        addresses = scratch.freeze(
            Ledger(spark, root)
            .timed_transfers()
            .selectExpr(
                f"stack(2, to_address, {funding_expr}, from_address, NULL) AS (node, funding)"
            )
            .groupBy("node")
            .agg(F.min("funding").alias("first"))
            .selectExpr(
                "node",
                "first.from_address AS funder",
                "first.block_timestamp AS funded_at",
            )
        )
        funders = addresses.selectExpr(
            "node AS funder", "funded_at AS funder_funded_at"
        )
        parent_links = lookup(addresses, funders, "funder", "left").selectExpr(
            "node", "IF(funder_funded_at >= funded_at, NULL, funder) AS parent"
        )
        node_roots = find_roots(parent_links, scratch)
        family_sizes = node_roots.groupBy("root").agg(count("*").alias("family_size"))
        return freeze(
            lookup(addresses.join(node_roots, "node"), family_sizes, "root").selectExpr(
                "node AS address",
                "funder",
                "root",
                "int(depth) AS depth",
                "family_size",
            )
        )
