"""Maintain the blocks table: load it, backfill missing heights, and release quarantined blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledgerloom.operators.cleaning import Unreadable, clean, enrich
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.rules import BROKEN_RULES_COLUMN, broken_rules, is_invalid_row
from ledgerloom.operators.schema_gate import check_schema
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.deliveries import RAW_BLOCKS, TEXT_BLOCKS
from ledgerloom.spec import PARTITION_DATE_FIELD
from ledgerloom.storage import ScratchDir
from ledgerloom.tables import BLOCKS, TEXT


class MaintainedBlocks:
    """The date-partitioned BLOCKS table and its quarantine table. Each row records its `source` and `outcome`.

    Each step adds only rows that are in neither table, so the steps can safely be rerun from the start.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._schema = BLOCKS.schema.add("source", TEXT).add("outcome", TEXT)

    def load(self, raw_df: DataFrame) -> None:
        """Load the primary export's deduplicated blocks that have a valid partition date."""
        self._admit(_clean_and_tag_source(raw_df, "raw"))

    def fill_gaps(self, text_df: DataFrame) -> None:
        """Load the secondary export's blocks at every height missing from the primary export."""
        primary_heights_df = (
            self.read().filter("source = 'raw'").select("number").distinct()
        )
        self._admit(
            lookup(
                _clean_and_tag_source(text_df, "text").filter("number IS NOT NULL"),
                primary_heights_df,
                "number",
                "anti",
            )
        )

    def release(self, *waived_rules: str) -> None:
        """Move quarantined blocks that violate only waived rules to BLOCKS."""
        quarantined_df = self._read(BLOCKS.quarantine)
        is_still_invalid = is_invalid_row(
            quarantined_df, BLOCKS.without_rules(*waived_rules)
        )
        released_df = quarantined_df.filter(~is_still_invalid).withColumn(
            "outcome", lit("released")
        )
        if released_df.isEmpty():
            return
        with ScratchDir(self._warehouse.spark) as scratch:
            self._append(
                scratch.freeze(
                    released_df.exceptAll(
                        self._read(BLOCKS.target).filter("outcome = 'released'")
                    )
                )
            )
        self._warehouse.replace(
            _with_broken_rules(quarantined_df.filter(is_still_invalid)),
            BLOCKS.quarantine,
        )

    def read(self) -> DataFrame:
        """Return the union of the target and quarantine tables."""
        return self._read(BLOCKS.target).unionByName(self._read(BLOCKS.quarantine))

    def _admit(self, df: DataFrame) -> None:
        stored_df = self.read().drop("outcome")
        outcome = when(is_invalid_row(df, BLOCKS), "quarantine").otherwise("loaded")
        with ScratchDir(self._warehouse.spark) as scratch:
            new_df = scratch.freeze(
                df.select(*stored_df.columns)
                .exceptAll(stored_df)
                .withColumn("outcome", outcome)
            )
            self._warehouse.append(
                _with_broken_rules(new_df.filter("outcome = 'quarantine'")),
                BLOCKS.quarantine,
            )
            self._append(new_df.filter("outcome = 'loaded'"))

    def _append(self, blocks_df: DataFrame) -> None:
        self._warehouse.append(enrich(blocks_df, BLOCKS), BLOCKS.target, by_day=True)

    def _read(self, table: str) -> DataFrame:
        return self._warehouse.read(table, self._schema)


def _clean_and_tag_source(raw_df: DataFrame, source: str) -> DataFrame:
    cleaned_df = clean(raw_df, BLOCKS, unreadable=Unreadable.NULL).filter(
        col(PARTITION_DATE_FIELD.name).isNotNull()
    )
    check_schema(cleaned_df, BLOCKS)
    return cleaned_df.withColumn("source", lit(source))


def _with_broken_rules(invalid_df: DataFrame) -> DataFrame:
    return invalid_df.withColumn(BROKEN_RULES_COLUMN, broken_rules(BLOCKS))


def blocks_maintenance_run(
    spark: SparkSession, export: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load blocks, fill gaps from the text export, waive the base fee rule, and return each block's outcome."""
    blocks = MaintainedBlocks(warehouse or Warehouse.parquet(spark))
    blocks.load(RAW_BLOCKS.read_as_stored(spark, export))
    blocks.fill_gaps(TEXT_BLOCKS.read_as_stored(spark, export))
    blocks.release("base_fee_per_gas")
    validated_columns = (
        "gas_limit",
        "gas_used",
        "base_fee_per_gas",
        "transaction_count",
    )
    return blocks.read().select(
        PARTITION_DATE_FIELD.name,
        "number",
        "hash",
        *validated_columns,
        "source",
        "outcome"
    )
