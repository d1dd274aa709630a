"""Read and write named tables through any Spark data source."""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from ledgerloom.functions.amounts import to_exact_decimal, total
from ledgerloom.functions.rows import row_checksum
from ledgerloom.sources.literals import create_empty_dataframe
from ledgerloom.spec import PARTITION_DATE_FIELD, TableSpec
from ledgerloom.storage import (
    PARQUET_OPTIONS,
    Folder,
    Staged,
    repartition_for_write,
    new_temp_folder,
)

# Options that would let a caller redirect a connector to a different table.
_TABLE_OPTIONS = ("dbtable", "table", "query")
# Spark writes null and empty-string partition values under this name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def observe_fingerprint(df: DataFrame) -> tuple[DataFrame, Callable[[], str]]:
    """Return the observed DataFrame and a function that returns its fingerprint (row count and checksum).

    Call the function only after the DataFrame has been written.
    """
    observation = Observation()
    # Observed expressions are interpreted, so compute the hash beforehand to benefit from codegen.
    checksum_df = df.withColumn("_checksum", row_checksum(df.columns))
    metrics = count("*").alias("rows"), total(to_exact_decimal("_checksum")).alias(
        "checksum"
    )
    observed_df = checksum_df.observe(observation, *metrics).drop("_checksum")
    return (
        observed_df,
        lambda: f"{observation.get['rows']}x{int(observation.get['checksum']) % 2**64:016x}",
    )


class Warehouse:
    """A data source format and its options. Table names always come from the job, never from an option.

    With a `path` option, each table is a folder under that path, partitioned either by day or by
    appended batch. Replaced tables and dropped partitions are moved to `_replaced` under the same path.
    Otherwise the format is treated as a connector and receives the table name as `dbtable`.
    Connectors support only appends and reads, and their tables must exist before a job reads them.
    """

    def __init__(
        self, spark: SparkSession, data_format: str, options: Mapping[str, str]
    ):
        self.spark = spark
        self._format = data_format
        self._root: Folder | None = None
        self._options: dict[str, str] = {}
        for key, value in options.items():
            if key.lower() == "path":
                self._root = Folder(spark, value)
            elif key.lower() not in _TABLE_OPTIONS:
                self._options[key] = value

    @classmethod
    def parquet(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Create a Parquet warehouse under `root`, or in a new temp folder on the cluster's shared storage."""
        return cls(
            spark, "parquet", {"path": root or new_temp_folder(spark, "warehouse").path}
        )

    def fitted(self, spec: TableSpec) -> TableSpec:
        """Return the spec, adding the partition date column if its table is already partitioned by day."""
        return spec.by_day() if self.days(spec.target) else spec

    def days(
        self, table: str, partition_column: str = PARTITION_DATE_FIELD.name
    ) -> dict[str, Folder]:
        """Map each day to its partition folder. The result is empty if the table is not partitioned by day."""
        if self._root is None:
            return {}
        folder = self._root / table
        prefix = f"{partition_column}="
        names = (name for name in folder.names() if name.startswith(prefix))
        return {
            unquote(name.removeprefix(prefix)).replace(
                _HIVE_DEFAULT_PARTITION, ""
            ): folder
            / name
            for name in names
        }

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the columns in `schema` from a table. A missing table folder yields an empty DataFrame."""
        reader = self.spark.read.format(self._format).options(
            **self._options_for(table)
        )
        if self._root is None:
            return reader.load().select(*schema.names)
        if not (self._root / table).exists():
            return create_empty_dataframe(self.spark, schema)
        return reader.schema(schema).load().select(*schema.names)

    def append(
        self, df: DataFrame, table: str, by_day: bool = False, clustered: bool = False
    ) -> None:
        """Append rows using the table's existing layout. A new table is partitioned by day if `by_day` is set.

        Set `clustered` to skip the shuffle when the rows are already clustered by day.
        """
        if by_day and self._root:
            self._require_by_day(table)
            self._writer(df, table, PARTITION_DATE_FIELD.name, clustered).mode(
                "append"
            ).save()
        else:
            self.publish(Staged(df), table, batch=f"x{uuid.uuid4().hex}")

    def publish(self, staged: Staged, table: str, batch: str) -> None:
        """Append staged rows as a named batch, unless that batch already exists.

        The batch is committed with a single rename, so the write is atomic and idempotent. Connectors
        and tables with a different layout fall back to a regular append and its guarantees.
        """
        if self.days(table):
            self.append(staged.rows, table, by_day=True)
        elif self._root is None or (self._root / table).holds("[^_.]*.*"):
            self._writer(staged.rows, table).mode("append").save()
        elif not (target := self._root / table / f"batch={batch}").exists():
            staging_folder = (
                staged.folder
                if self._takes_files_of(staged)
                else self._write_aside(staged.rows)
            )
            (self._root / table).create()
            staging_folder.publish_as(target)

    def publish_days(self, staged: Staged, table: str, days: Sequence[date]) -> None:
        """Idempotently publish the given days from staged data that is partitioned by day.

        New partitions are moved into place if their files are compatible with the table; all others
        are overwritten. A connector receives only the rows it does not already contain.
        """
        if self._root is None:
            day_filter = col(PARTITION_DATE_FIELD.name).isin(list(days))
            existing_df = self.read(table, staged.rows.schema).filter(day_filter)
            self.append(staged.rows.filter(day_filter).exceptAll(existing_df), table)
            return
        self._require_by_day(table)
        folder = self._root / table
        can_move_files = self._takes_files_of(staged)
        days_to_rewrite = []
        folder.create()
        for day in days:
            name = f"{PARTITION_DATE_FIELD.name}={day.isoformat()}"
            if can_move_files and not (folder / name).exists():
                (staged.folder / name).publish_as(folder / name)
            else:
                days_to_rewrite.append(day)
        if days_to_rewrite:
            self.replace_days(
                staged.rows.filter(
                    col(PARTITION_DATE_FIELD.name).isin(days_to_rewrite)
                ),
                table,
                PARTITION_DATE_FIELD.name,
            )

    def replace_days(
        self,
        df: DataFrame,
        table: str,
        partition_column: str,
        days_to_drop: Iterable[str] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite the day partitions present in `df` and drop those in `days_to_drop`.

        This is idempotent and safe to retry after a failure. See `append` for `clustered`.
        """
        self._require_by_day(table)
        writer = self._writer(df, table, partition_column, clustered)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save()
        partitions = self.days(table, partition_column)
        for day in partitions.keys() & days_to_drop:
            partitions[day].retire(self._root / "_replaced" / table)

    def replace(
        self, df: DataFrame, table: str, partition_column: str | None = None
    ) -> None:
        """Overwrite the table with `df`. The old table stays in place until the new one is fully written."""
        self._require_files()
        staging_folder = self._write_aside(df, partition_column)
        (self._root / table).retire(self._root / "_replaced")
        staging_folder.publish_as(self._root / table)

    def _write_aside(
        self, df: DataFrame, partition_column: str | None = None
    ) -> Folder:
        staging_name = f"_attempt-{uuid.uuid4().hex}"
        self._writer(df, staging_name, partition_column).save()
        return self._root / staging_name

    def _takes_files_of(self, staged: Staged) -> bool:
        return (
            self._format == "parquet"
            and not self._options
            and staged.moves_cheaply_to(self._root)
        )

    def _require_files(self) -> None:
        if self._root is None:
            raise ValueError("replacing rows takes a file format with a path option")

    def _require_by_day(self, table: str) -> None:
        self._require_files()
        if (self._root / table).holds("{part-*,batch=*}"):
            raise ValueError(
                f"{table} is not kept by day; day folders would hide its rows"
            )

    def _writer(
        self,
        df: DataFrame,
        table: str,
        partition_column: str | None = None,
        clustered: bool = False,
    ) -> DataFrameWriter:
        if partition_column and not clustered:
            df = repartition_for_write(df, partition_column)
        writer = (
            df.write.partitionBy(partition_column) if partition_column else df.write
        )
        defaults = PARQUET_OPTIONS if self._format == "parquet" else {}
        return writer.format(self._format).options(
            **defaults | self._options_for(table)
        )

    def _options_for(self, table: str) -> dict[str, str]:
        location = (
            {"path": (self._root / table).path} if self._root else {"dbtable": table}
        )
        return self._options | location
