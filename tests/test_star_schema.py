"""Tests for the star schema load's shuffle size and the hex packing that reduces it."""

from ledgerloom.functions.hex_text import pack_hex_columns, unpack_hex_columns
from ledgerloom.plans.star_schema import ledger_star_schema_load
from tests.comparing import rows
from tests.exports import generate_transactions, write_export
from tests.measuring import measure_disk_bytes

# Synthetic test data: hex strings, most of them deliberately malformed.
EDGE_CASE_STRINGS = [
    None,
    "",
    "0x",
    "0x00",
    "0x01",
    "0x0",
    "0xab",
    "0xAB",
    "0Xab",
    "0xab\n",
    "0xa\n",
    " 0xab ",
    "ab",
    "0xé",
    "\0",
]


def test_hex_packing_round_trips_without_collisions(spark):
    text_df = spark.createDataFrame(
        enumerate([*EDGE_CASE_STRINGS, "0x" + "5f" * 30_000]), "n int, text string"
    )
    packed_df = pack_hex_columns(text_df, ["text"])
    assert len(set(rows(packed_df, "text"))) == len(EDGE_CASE_STRINGS) + 1
    assert len(rows(packed_df)[-1][1]) == 30_001
    assert rows(unpack_hex_columns(packed_df, ["text"])) == rows(text_df)


def test_disk_bytes_per_fact_are_bounded_without_broadcast_join(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    export = write_export(
        tmp_path, raw_transactions=generate_transactions(20_000, addresses=2000)
    )
    assert (
        measure_disk_bytes(
            spark, lambda: ledger_star_schema_load(spark, export).toArrow()
        )
        / 20_000
        < 800
    )
