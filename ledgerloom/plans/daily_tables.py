"""Date-partitioned derived tables that can be rebuilt in full or for a date range."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.functions.amounts import to_exact_decimal
from ledgerloom.functions.rows import row_checksum
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.reshape import union_all
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.day_folders import DayRange
from ledgerloom.sources.ledger import Ledger
from ledgerloom.storage import ScratchDir


@dataclass(frozen=True)
class DailyTable:
    """A derived table partitioned by the string column `date`.

    `rows_of` returns the rows that match a filter on `date`, or all rows if the filter is None.
    `telling_columns` are checksummed to detect stale partitions. They are the columns that change
    when a block or transaction moves out of a partition.
    """

    name: str
    rows_of: Callable[[Ledger, Column | None], DataFrame]
    telling_columns: Sequence[str]

    def build(
        self, ledger: Ledger, warehouse: Warehouse | None, days: DayRange | None
    ) -> DataFrame:
        """Overwrite the whole table or a date range, and return the table. Creates a warehouse if none is given."""
        warehouse, full_df = warehouse or Warehouse.parquet(ledger.spark), self.rows_of(
            ledger, None
        )

        def read_stored() -> DataFrame:
            # Spark writes empty strings to the null partition, so restore them on read.
            return warehouse.read(self.name, full_df.schema).fillna("", "date")

        if days in (None, DayRange()):
            warehouse.replace(full_df, self.name, "date")
        else:
            self._rebuild(ledger, warehouse, read_stored(), days.covers("date"))
        return read_stored()

    def _rebuild(
        self,
        ledger: Ledger,
        warehouse: Warehouse,
        stored_df: DataFrame,
        date_filter: Column,
    ) -> None:
        """Overwrite the requested partitions, and any others that still hold keys that have moved into them.

        A redelivery moves a key to a later partition. Rebuilding its old partition may in turn pull in
        keys from earlier ones, so the search repeats until no more stale partitions are found.
        """
        with ScratchDir(ledger.spark) as scratch:
            rebuilt_dfs, overwrite_filter, frontier_filter = (
                [scratch.freeze(self.rows_of(ledger, date_filter))],
                date_filter,
                date_filter,
            )
            while candidate_days := _find_days_with_shared_keys(
                ledger,
                frontier_filter,
                list(warehouse.days(self.name, "date")),
                overwrite_filter,
            ):
                candidate_filter = col("date").isin(candidate_days)
                recomputed_df = scratch.freeze(self.rows_of(ledger, candidate_filter))
                stale_days = {
                    day
                    for day, _ in self._checksums(recomputed_df)
                    ^ self._checksums(stored_df.filter(candidate_filter))
                }
                if not stale_days:
                    break
                frontier_filter = col("date").isin(stale_days)
                rebuilt_dfs.append(recomputed_df.filter(frontier_filter))
                overwrite_filter |= frontier_filter
            output_df = union_all(rebuilt_dfs)
            emptied_days_df = (
                stored_df.filter(overwrite_filter)
                .select("date")
                .distinct()
                .subtract(output_df.select("date").distinct())
            )
            warehouse.replace_days(
                output_df,
                self.name,
                "date",
                [day for (day,) in emptied_days_df.collect()],
            )

    def _checksums(self, df: DataFrame) -> set[tuple]:
        """Return a (date, sum of row checksums) pair for each partition."""
        checksums_df = df.select(
            "date", row_checksum(self.telling_columns).alias("checksum")
        )
        return set(
            checksums_df.groupBy("date")
            .agg(F.sum(to_exact_decimal("checksum")))
            .collect()
        )


def _find_days_with_shared_keys(
    ledger: Ledger, date_filter: Column, stored_days: list[str], exclude_filter: Column
) -> list[str]:
    """Return the non-excluded stored days that share a block or transaction hash with the `date_filter` days."""
    source_dfs = (ledger.block_deliveries(), ledger.transaction_deliveries())
    key_dates_df = union_all(
        source_df.select("hash", "date") for source_df in source_dfs
    )
    other_days_df = key_dates_df.filter(col("date").isin(stored_days) & ~exclude_filter)
    shared_keys_df = lookup(
        other_days_df,
        key_dates_df.filter(date_filter).select("hash").distinct(),
        "hash",
        "semi",
    )
    return [day for (day,) in shared_keys_df.select("date").distinct().collect()]
