"""Contract bytecode history as an SCD Type 2 table, with each version valid for a range of blocks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from ledgerloom.operators.ordered import BAND, with_neighbours
from ledgerloom.sinks.merge_table import MergeTable, replace_groups_by_key
from ledgerloom.sources.deliveries import RAW_CONTRACTS
from ledgerloom.sources.ledger import trim_string_columns
from ledgerloom.sources.replay import DEFAULT_CUTOFF, split_at_cutoff
from ledgerloom.storage import Folder, ScratchDir, new_temp_folder

# An address has at most one observation per block, so a band holds at most 2**12 rows per address.
_BAND_BITS = 12


def build_code_versions(observations_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Build code versions from observations with one `code_sha256` per `address` and `block_number`.

    A version starts whenever the code differs from the previous observation, so reverting to
    earlier code creates a new version.
    """

    def with_block_neighbours(rows: DataFrame, value_col: str) -> DataFrame:
        banded_df = scratch.freeze(rows).withColumn(
            BAND, shiftright("block_number", _BAND_BITS)
        )
        return with_neighbours(banded_df, ["address"], ["block_number"], value_col)

    version_starts_df = with_block_neighbours(observations_df, "code_sha256").filter(
        "NOT previous <=> code_sha256"
    )
    return with_block_neighbours(
        version_starts_df.select(*observations_df.columns), "block_number"
    ).selectExpr(
        "address",
        "CAST(position AS int) AS version",
        "code_sha256",
        "block_number AS valid_from_block",
        "following AS valid_to_block",
        "following IS NULL AS is_current",
    )


class CodeHistory:
    """Maintains the version history table and the observations used to rebuild it per address.

    Observations are retained because a late-arriving one can split an existing version.
    """

    def __init__(self, root: Folder):
        self._observations = MergeTable(
            root / "CODE_OBSERVATIONS",
            "address string, block_number bigint, bytecode string",
            _deduplicate_observations,
            located_by="address",
        )
        self._history = MergeTable(
            root / "CODE_HISTORY",
            "address string, version int, code_sha256 string, valid_from_block bigint, "
            "valid_to_block bigint, is_current boolean",
            replace_groups_by_key("address"),
        )

    def merge(self, contracts_df: DataFrame) -> None:
        """Merge a batch of raw contracts and rebuild the history of the affected addresses only."""
        non_null_df = trim_string_columns(
            contracts_df.select("address", "block_number", "bytecode")
        ).dropna()
        with ScratchDir(contracts_df.sparkSession) as scratch:
            incoming_df = scratch.freeze(_deduplicate_observations(non_null_df))
            # Most addresses are new, so read stored bytecode only for the few that already exist.
            matched_df = self._observations.read(
                keys=incoming_df.select("address").distinct()
            )
            existing_addresses_df = scratch.freeze(
                matched_df.select("address").distinct()
            )
            existing_df = self._observations.read(keys=existing_addresses_df)
            observations_df = _deduplicate_observations(
                existing_df.unionByName(self._observations.merge(incoming_df))
            )
            digests_df = observations_df.selectExpr(
                "address", "block_number", "sha2(bytecode, 256) AS code_sha256"
            )
            self._history.merge(build_code_versions(digests_df, scratch))

    def read(self) -> DataFrame:
        """Return one row per version. `valid_to_block` is exclusive, and null for the current version."""
        return self._history.read()


def _deduplicate_observations(rows: DataFrame) -> DataFrame:
    return rows.groupBy("address", "block_number").agg(
        F.max("bytecode").alias("bytecode")
    )


def contracts_version_history(
    spark: SparkSession, export: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the code history from the data before `cutoff`, merge in the rest, and return the result."""
    history = CodeHistory(new_temp_folder(spark, "code-history"))
    for batch_df in split_at_cutoff(RAW_CONTRACTS.read(spark, export), cutoff):
        history.merge(batch_df)
    return history.read()
