"""Raw source tables, which still contain duplicates, padded values and conflicting record versions.

A root stores each table either in date partitions (`blocks/date=...`) or as a flat export
(`raw_blocks.parquet`, a file or a folder of files). Only `date` and `last_modified` in the three
typed tables are guaranteed to be non-null. Key uniqueness and referential integrity are not guaranteed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

from ledgerloom.errors import SourceMissingError
from ledgerloom.spec import TableSpec
from ledgerloom.storage import Folder
from ledgerloom.tables import BIGINT, BLOCKS, CONTRACTS, TEXT, TRANSACTIONS


@dataclass(frozen=True)
class SourceTable:
    """A raw source table, defined by its export name, target table spec and expected schema."""

    name: str
    spec: TableSpec
    schema: StructType
    day_folder: str | None = None

    def locate(self, spark: SparkSession, root: str) -> str:
        """Return the table's path under `root`."""
        for name in filter(None, (f"{self.name}.parquet", self.day_folder)):
            if (folder := Folder(spark, root) / name).exists():
                return folder.path
        raise SourceMissingError(self.name, root)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table with its expected schema. No file is opened until an action runs."""
        return spark.read.schema(self.schema).parquet(self.locate(spark, root))

    def read_as_stored(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for jobs that cast or validate types."""
        return spark.read.parquet(self.locate(spark, root))

    def read_stream(
        self, spark: SparkSession, root: str, max_bytes_per_batch: int
    ) -> DataFrame:
        """Stream the table's files as they arrive, using its expected schema."""
        parent, _, name = self.locate(spark, root).rpartition("/")
        # A flat export may be a single file, which the streaming file source accepts only as a glob.
        pattern = name if name == self.day_folder else "{" + name + "}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", max_bytes_per_batch)
            # By default, Spark skips files whose timestamp is more than a week older than the newest file's.
            .option("maxFileAge", "36500d")
            .parquet(f"{parent}/{pattern}")
        )


def _make_typed_source(spec: TableSpec, **extra_columns: DataType) -> SourceTable:
    column_types = {field.source: field.data_type for field in spec.fields}
    column_types |= {"date": TEXT, **extra_columns, "last_modified": TimestampType()}
    schema = StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )
    return SourceTable(f"raw_{spec.name}", spec, schema, day_folder=spec.name)


def _make_text_source(spec: TableSpec) -> SourceTable:
    schema = StructType(
        [StructField(name, TEXT) for name in spec.by_day().source_columns]
    )
    return SourceTable(f"text_{spec.name}", spec, schema)


RAW_BLOCKS = _make_typed_source(BLOCKS, timestamp=BIGINT, parent_hash=TEXT)
RAW_TRANSACTIONS = _make_typed_source(
    TRANSACTIONS, block_number=BIGINT, transaction_index=BIGINT, block_timestamp=BIGINT
)
RAW_CONTRACTS = _make_typed_source(CONTRACTS, block_number=BIGINT)
RAW_TABLES = (RAW_BLOCKS, RAW_TRANSACTIONS, RAW_CONTRACTS)

TEXT_BLOCKS = _make_text_source(BLOCKS)
TEXT_TRANSACTIONS = _make_text_source(TRANSACTIONS)
TEXT_TABLES = (TEXT_BLOCKS, TEXT_TRANSACTIONS)
