"""Incremental star schema load: an address dimension with stable surrogate keys, and a transaction fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from ledgerloom.functions.hex_text import pack_hex_columns, unpack_hex_columns
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordered import with_balanced_bands, with_neighbours
from ledgerloom.plans.incremental import IncrementalTable
from ledgerloom.sinks.batch_table import BATCH_COLUMN, BatchTable
from ledgerloom.sources.deliveries import RAW_TRANSACTIONS
from ledgerloom.sources.ledger import trim_string_columns
from ledgerloom.sources.replay import DEFAULT_CUTOFF, split_at_cutoff
from ledgerloom.spec import Field, TableSpec
from ledgerloom.storage import Folder, ScratchDir, new_temp_folder
from ledgerloom.tables import BIGINT, DOUBLE, TEXT

_ADDRESS_ROLES = ("from", "to")
_HASHES = ("hash", "block_hash")
_ADDRESSES = ("from_address", "to_address")
_FACT_TABLE_SPEC = TableSpec(
    name="transaction facts",
    target="TRANSACTION_FACTS",
    fields=(
        Field("hash", TEXT),
        Field("block_hash", TEXT),
        Field("from_key", BIGINT),
        Field("to_key", BIGINT),
        Field("value", DOUBLE),
    ),
)


class StarSchema:
    """An address dimension and a transaction fact table. Surrogate keys are consecutive from 1 and never change.

    Each run writes the dimension before the facts and appends only new rows to each, so it is safe
    to retry after an interruption and facts never reference a missing address.
    """

    def __init__(self, root: Folder):
        self._addresses = BatchTable(
            root / "ADDRESS_KEYS", "address string, address_key bigint"
        )
        self._facts = IncrementalTable(root, _FACT_TABLE_SPEC)

    def merge(self, raw_df: DataFrame, run_id: int | None = None) -> None:
        """Append new addresses and deduplicated facts from raw transactions. Rows with a null hash are dropped."""
        transactions_df = trim_string_columns(raw_df).filter("hash IS NOT NULL")
        with ScratchDir(raw_df.sparkSession) as scratch:
            self._give_keys(
                transactions_df.select(explode(array(*_ADDRESSES)).alias("address")),
                scratch,
            )
        facts_df = pack_hex_columns(
            transactions_df.select(*_HASHES, *_ADDRESSES, "value"), _HASHES + _ADDRESSES
        )
        for role in _ADDRESS_ROLES:
            facts_df = lookup(
                facts_df, self._dimension(role), f"{role}_address", "left"
            )
        # Surrogate keys map one-to-one to addresses, so deduplicate last, when the rows are narrowest.
        self._facts.append_new(
            unpack_hex_columns(facts_df.drop(*_ADDRESSES).distinct(), _HASHES), run_id
        )

    def read(self) -> DataFrame:
        """Return all facts with their load run and the addresses joined from the dimension."""
        facts_df = pack_hex_columns(self._facts.read(), _HASHES)
        for role in _ADDRESS_ROLES:
            facts_df = lookup(facts_df, self._dimension(role), f"{role}_key", "left")
        facts_df = facts_df.select(
            *_HASHES, "from_key", "to_key", *_ADDRESSES, "value", "load_run"
        )
        return unpack_hex_columns(facts_df, _HASHES + _ADDRESSES)

    def _give_keys(self, addresses_df: DataFrame, scratch: ScratchDir) -> None:
        existing_df = self._addresses.read()
        new_df = scratch.freeze(
            addresses_df.dropna().distinct().join(existing_df, "address", "anti")
        )
        numbered_df = with_neighbours(
            with_balanced_bands(new_df, ["address"], scratch),
            [],
            ["address"],
            "address",
        )
        self._addresses.append(
            numbered_df.withColumn("address_key", col("position") + existing_df.count())
        )

    def _dimension(self, role: str) -> DataFrame:
        """Return the packed address dimension, with a shuffle hash join hint to avoid sorting the facts."""
        addresses_df = pack_hex_columns(
            self._addresses.read().drop(BATCH_COLUMN), ["address"]
        )
        return addresses_df.toDF(f"{role}_address", f"{role}_key").hint("shuffle_hash")


def ledger_star_schema_load(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Load transactions into a star schema in two batches, split at `cutoff`, and return the facts."""
    star_schema = StarSchema(new_temp_folder(spark, "star"))
    for run_id, batch_df in enumerate(
        split_at_cutoff(RAW_TRANSACTIONS.read(spark, export), cutoff), 1
    ):
        star_schema.merge(batch_df, run_id)
    return star_schema.read()
