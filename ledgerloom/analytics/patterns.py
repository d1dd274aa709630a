"""Detection of suspicious trading patterns: round-trip transfers and sandwich attacks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    struct,
    when,
)

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordered import AT_HOME, BAND, OFFSET, with_overlapping_bands
from ledgerloom.sources.ledger import Ledger

_INDEX_BAND_BITS = 10


def round_trip_transfers(
    spark: SparkSession, root: str, max_delay_seconds: int = 86_400
) -> DataFrame:
    """Match each transfer to its earliest return transfer within `max_delay_seconds`, dropping those
    without one. Such round trips can indicate wash trading.

    To avoid a pairwise self-join, transfers are filtered to the few address pairs active in both directions
    and reduced to one row per direction and second. A descending window over each time band then finds
    the next transfer in the opposite direction.
    """
    join_keys = ["from_address", "to_address", "block_timestamp"]
    transfers_df = _filter_reciprocal_transfers(Ledger(spark, root).timed_transfers())
    per_second_df = transfers_df.groupBy(*join_keys).agg(
        F.min(struct("block_timestamp", "hash", "value")).alias("first")
    )
    sorted_addresses = least("from_address", "to_address"), greatest(
        "from_address", "to_address"
    )
    lookahead_window = (
        Window.partitionBy("low", "high", BAND)
        .orderBy(desc(OFFSET))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_forward = col("from_address") < col("to_address")
    next_forward, next_reverse = (
        F.min(when(direction, col("first"))).over(lookahead_window)
        for direction in (is_forward, ~is_forward)
    )
    matched_df = (
        with_overlapping_bands(
            per_second_df,
            "block_timestamp",
            max_delay_seconds.bit_length() + 1,
            look_ahead=max_delay_seconds,
        )
        .withColumns(dict(zip(("low", "high"), sorted_addresses, strict=True)))
        .withColumn("answer", when(is_forward, next_reverse).otherwise(next_forward))
        .withColumn(
            "seconds_between", col("answer.block_timestamp") - col("block_timestamp")
        )
        .filter(col(AT_HOME) & (col("seconds_between") <= max_delay_seconds))
        .select(*join_keys, "answer", "seconds_between")
    )
    return lookup(transfers_df, matched_df, join_keys).selectExpr(
        "hash",
        "from_address",
        "to_address",
        "value",
        "answer.hash AS return_hash",
        "answer.value AS return_value",
        "seconds_between",
    )


def _filter_reciprocal_transfers(transfers_df: DataFrame) -> DataFrame:
    """Keep transfers between address pairs that transact in both directions.

    Pairs are keyed by a hash, which is cheap to shuffle. A collision only lets extra rows through.
    """
    pair_hash = expr(
        "xxhash64(least(from_address, to_address), greatest(from_address, to_address))"
    )
    is_reciprocal = expr(
        "min(from_address < to_address) != max(from_address < to_address)"
    )
    keyed_df = transfers_df.withColumn("pair", pair_hash)
    reciprocal_pairs_df = (
        keyed_df.groupBy("pair")
        .agg(is_reciprocal.alias("both_ways"))
        .filter("both_ways")
    )
    return lookup(keyed_df, reciprocal_pairs_df, "pair", "semi").drop("pair")


def sandwich_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Find possible sandwich attacks: three consecutive transactions in a block with the same recipient,
    where the first and last share a sender and the middle one has a different sender.
    """
    transactions_df = (
        Ledger(spark, root)
        .inclusions("transaction_index", "from_address", "to_address")
        .filter("transaction_index IS NOT NULL")
        .groupBy("block_hash", "transaction_index")
        .agg(F.min(struct("hash", "from_address", "to_address")).alias("middle"))
    )
    block_window = Window.partitionBy("block_hash", BAND).orderBy(OFFSET)
    neighbour_cols = {
        "front": lag("middle").over(block_window),
        "back": lead("middle").over(block_window),
        "adjacent": lead(OFFSET).over(block_window) - lag(OFFSET).over(block_window)
        == 2,
    }
    return (
        with_overlapping_bands(
            transactions_df,
            "transaction_index",
            _INDEX_BAND_BITS,
            look_back=1,
            look_ahead=1,
        )
        .withColumns(neighbour_cols)
        .filter(f"{AT_HOME} AND adjacent")
        .filter(
            "front.to_address = middle.to_address AND back.to_address = middle.to_address"
        )
        .filter(
            "front.from_address = back.from_address AND front.from_address != middle.from_address"
        )
        .selectExpr(
            "block_hash",
            "transaction_index",
            "middle.to_address",
            "front.from_address AS attacker",
            "middle.from_address AS victim",
            "front.hash AS front_hash",
            "middle.hash AS victim_hash",
            "back.hash AS back_hash",
        )
    )
