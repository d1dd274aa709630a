"""Time-ordered tracing and taint analysis of block producers' funds."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    size,
    when,
)

from ledgerloom.graph.routes import (
    build_routes,
    index_vertices,
    send,
    with_endpoint_nodes,
)
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.reshape import union_all
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import ScratchDir, repartition_for_write, freeze

_DAYS_PER_WINDOW = 7
_BEFORE_FIRST_WINDOW = -1


def miner_fund_trace(spark: SparkSession, root: str, max_hops: int = 4) -> DataFrame:
    """Return the addresses reachable from a block producer within `max_hops` transfers with strictly
    increasing timestamps, with the minimum hop count and earliest arrival time over all such paths.

    Paths are never enumerated. An earlier arrival can be extended by every transfer that a later one
    can, so each hop keeps only the earliest arrival per address.
    """
    ledger = Ledger(spark, root)
    miners = ledger.miners()
    with ScratchDir(spark) as scratch:
        # A producer can start a path at any time, so transfers into producers can be dropped.
        transfers = ledger.timed_transfers().selectExpr(
            "from_address AS sender", "to_address AS address", "block_timestamp AS time"
        )
        transfers = scratch.freeze(lookup(transfers, miners, "address", "anti"))
        eligible_transfers = lookup(
            transfers, miners.selectExpr("address AS sender"), "sender", "semi"
        )
        arrivals_by_hop = []
        for hops in range(1, max_hops + 1):
            arrivals = scratch.freeze(
                eligible_transfers.groupBy("address").agg(F.min("time").alias("time"))
            )
            arrivals_by_hop.append(arrivals.withColumn("hops", lit(hops)))
            frontier = arrivals.selectExpr("address AS sender", "time AS funded_at")
            eligible_transfers = lookup(transfers, frontier, "sender").filter(
                "time > funded_at"
            )
        aggregations = (
            F.min("hops").alias("hops"),
            F.min("time").alias("earliest_time"),
        )
        return freeze(union_all(arrivals_by_hop).groupBy("address").agg(*aggregations))


def value_taint_shares(spark: SparkSession, root: str) -> DataFrame:
    """Compute the share of each address's received value that originates from block producers.

    Everything a producer sends is tainted. Other senders propagate the tainted share of the value they
    received on earlier days, so days are processed sequentially and each day's transfers in parallel.
    Dates with no dependency between them, such as malformed dates with few rows, are batched as one day.
    """
    ledger = Ledger(spark, root)
    miners = ledger.miners()
    with ScratchDir(spark) as scratch:
        flows = (
            ledger.transfers("date")
            .groupBy(
                "date", col("from_address").alias("src"), col("to_address").alias("dst")
            )
            .agg(F.sum("value").alias("value"))
        )
        flows = scratch.freeze(lookup(flows, miners.toDF("dst"), "dst", "anti"))
        vertices = index_vertices(flows, scratch)
        weighted_flows = scratch.freeze(_weighted_flows(flows, miners))
        date_to_day, num_days = _schedule_dates(weighted_flows)
        edges = lookup(
            with_endpoint_nodes(weighted_flows, vertices), date_to_day, "date"
        )
        routes = build_routes(edges, "day").withColumn(
            "week", expr(f"day div {_DAYS_PER_WINDOW}")
        )
        routes = scratch.freeze(
            repartition_for_write(routes, "week"), partition_by="week"
        )
        sources = vertices.join(miners.toDF("vertex"), "vertex", "semi").selectExpr(
            "node.*", "1D AS amount"
        )
        taint = _propagate_taint(sources, routes, num_days, scratch)

        received = flows.groupBy(col("dst").alias("vertex")).agg(
            F.sum("value").alias("value")
        )
        return freeze(
            received.join(vertices.select("vertex", "node.id"), "vertex")
            .join(taint, "id", "left")
            .fillna(0, "amount")
            .selectExpr(
                "vertex AS address",
                "value AS value_received",
                "amount AS tainted_value",
                "amount / value AS taint_share",
            )
        )


def _weighted_flows(flows: DataFrame, miners: DataFrame) -> DataFrame:
    """Compute the `weight` with which the tainted total of `src` propagates to `dst` on each `date`.

    The weight is the value sent divided by the total received on earlier days. It is independent of
    taint, so it is computed for all days at once. Producers are seeded with a fully tainted value of 1
    before the first day. `last_funded` is the latest earlier day with an inflow, or null for a producer.
    """
    prior_dates_window = (
        Window.partitionBy("src")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    funded_senders = (
        flows.selectExpr(
            "date", "stack(2, dst, value, false, src, 0D, true) AS (src, got, sends)"
        )
        .unionByName(
            miners.selectExpr("address AS src", "1D AS got"), allowMissingColumns=True
        )
        .groupBy("src", "date")
        .agg(F.sum("got").alias("got"), F.max("sends").alias("sends"))
        .withColumn("got_before", F.sum("got").over(prior_dates_window))
        .withColumn(
            "last_funded",
            F.max(when(col("got") > 0, col("date"))).over(prior_dates_window),
        )
        .filter("sends AND got_before > 0")
        .select("src", "date", "got_before", "last_funded")
    )
    funded_flows = lookup(flows, funded_senders, ["src", "date"])
    return funded_flows.selectExpr(
        "date", "src", "dst", "value / got_before AS weight", "last_funded"
    )


def _schedule_dates(weighted_flows: DataFrame) -> tuple[DataFrame, int]:
    """Return a mapping from each `date` to its zero-based processing `day`, and the number of days.

    A day boundary is needed only after a date that a later date depends on: the last one on which any of
    that date's senders was funded. Only these boundaries are collected to the driver, one per plan step.
    """
    dependencies = weighted_flows.groupBy("date").agg(
        F.max("last_funded").alias("waits_for")
    )
    boundaries = dependencies.agg(collect_set("waits_for")).first()[0]
    prior_boundaries = F.filter(
        lit(boundaries).cast("array<string>"), lambda boundary: boundary < col("date")
    )
    return (
        dependencies.select("date", size(prior_boundaries).alias("day")),
        len(boundaries) + 1,
    )


def _propagate_taint(
    sources: DataFrame, routes: DataFrame, num_days: int, scratch: ScratchDir
) -> DataFrame:
    """Propagate taint through all days and return each node's final tainted `amount`.

    After each week, amounts are partitioned by the next week in which their node sends, or go to a final
    partition. Each week reads only its own partition, so idle addresses are neither read nor rewritten.
    """
    weeks = list(batched(range(num_days), _DAYS_PER_WINDOW))
    schedule = scratch.freeze(
        repartition_for_write(
            _build_send_schedule(sources, routes, len(weeks)), "week"
        ),
        partition_by="week",
    )
    state_dir = scratch.folder()

    def write_amounts(amounts: DataFrame, week: int) -> None:
        scheduled_amounts = amounts.join(
            schedule.filter(col("week") == week).drop("week"), "id"
        )
        scheduled_amounts.write.mode("append").parquet(
            state_dir.path, partitionBy="due"
        )

    def read_amounts(week: int) -> DataFrame:
        (partition_dir := state_dir / f"due={week}").create()
        partial_amounts = sources.sparkSession.read.schema(sources.schema).parquet(
            partition_dir.path
        )
        return partial_amounts.groupBy("id", "shards").agg(
            F.sum("amount").alias("amount")
        )

    write_amounts(sources, _BEFORE_FIRST_WINDOW)
    for week, week_days in enumerate(weeks):
        amounts = read_amounts(week)
        for day in week_days:
            amounts = send(
                amounts, routes.filter(f"week = {week} AND day = {day}"), keep=True
            )
        write_amounts(amounts, week)
    return read_amounts(len(weeks))


def _build_send_schedule(
    sources: DataFrame, routes: DataFrame, num_weeks: int
) -> DataFrame:
    """For each `id` and `week` in which it sends or receives, find the next week it sends in (`due`)."""
    activity_dfs = [
        routes.selectExpr("id", "week", "week AS sends_in"),
        routes.selectExpr("explode(targets.id) AS id", "week", "NULL AS sends_in"),
        sources.selectExpr("id", f"{_BEFORE_FIRST_WINDOW} AS week", "NULL AS sends_in"),
    ]
    later_weeks_window = (
        Window.partitionBy("id")
        .orderBy(desc("week"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    active_weeks = (
        union_all(activity_dfs)
        .groupBy("id", "week")
        .agg(F.max("sends_in").alias("sends_in"))
    )
    return active_weeks.select(
        "id",
        "week",
        coalesce(F.min("sends_in").over(later_weeks_window), lit(num_weeks)).alias(
            "due"
        ),
    )
