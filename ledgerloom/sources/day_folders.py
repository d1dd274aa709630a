"""Date-partitioned source tables stored as `<root>/<table>/date=yyyy-MM-dd/*.parquet`."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StringType

from ledgerloom.errors import SourceMissingError
from ledgerloom.functions.cells import format_as_raw_text, parse_day
from ledgerloom.operators.cleaning import source_columns
from ledgerloom.operators.reshape import union_all
from ledgerloom.operators.schema_gate import require_columns
from ledgerloom.sources.literals import create_empty_dataframe
from ledgerloom.spec import PARTITION_DATE_FIELD, TableSpec
from ledgerloom.storage import PARQUET_OPTIONS, Folder

log = logging.getLogger(__name__)

_PARTITION_DIR_PATTERN = re.compile(
    rf"{PARTITION_DATE_FIELD.source}=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"
)
# Each task sorts its rows by date before writing; this many can be sorted without spilling to disk.
_ROWS_PER_LANDING_TASK = 250_000


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`, unbounded by default."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def year(cls, year: int) -> Self:
        return cls(date(year, 1, 1), date(year, 12, 31))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def covers(self, column: str) -> Column:
        """Return a predicate that checks whether `column` is a valid date within the range.

        The bounds are plain comparisons, so they are pushed down to the scan, where they prune date
        partitions or skip row groups in a flat export.
        """
        day = col(column)
        is_valid_date = parse_day(day.cast("string")).isNotNull()
        return (
            day.between(self.first.isoformat(), self.last.isoformat()) & is_valid_date
        )


class DayFolders:
    """Reads and writes the date-partitioned tables under a source root.

    Partitions are pruned by folder name before any path is passed to Spark, so files in other
    partitions are never listed or opened. Historical data therefore adds no cost to a daily load,
    and corrupt files in it cannot fail the load.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def days(self, spec: TableSpec, day_range: DayRange = DayRange()) -> list[date]:
        """List the partition dates in a range, oldest first. Folders without a valid date are skipped."""
        folder = self._root / spec.name
        if not folder.exists():
            error = SourceMissingError(spec.name, folder.path)
            log.error("%s", error)
            raise error
        return [
            day
            for name in folder.names()
            if (day := _parse_partition_date(name)) and day in day_range
        ]

    def extract(self, spec: TableSpec, day_range: DayRange = DayRange()) -> DataFrame:
        """Read the spec's source columns, as stored, from every partition in a date range."""
        return self.read_days(spec, self.days(spec, day_range))

    def read_days(self, spec: TableSpec, days: Sequence[date]) -> DataFrame:
        """Like `read_complete_days`, but raise `SchemaError` if any partition is missing a column."""
        df, missing_by_day = self.read_complete_days(spec, days)
        for day, columns in missing_by_day.items():
            require_columns(f"{spec.name} of {day}", columns, present=[])
        return df

    def read_complete_days(
        self, spec: TableSpec, days: Sequence[date]
    ) -> tuple[DataFrame, dict[date, list[str]]]:
        """Return the spec's source columns from complete partitions, and the missing columns of the others.

        Schema merging would fill a missing column with nulls, so each partition is validated separately
        first. The file list is fixed at the time of the call. A column that the exporter wrote with
        different types in different files is returned as a string.
        """
        log.info(
            "%s: reading %d day folders under %s", spec.name, len(days), self._root.path
        )
        folders = {
            day: self._root
            / spec.name
            / f"{PARTITION_DATE_FIELD.source}={day.isoformat()}"
            for day in days
        }
        missing_by_day = {
            day: missing
            for day, folder in folders.items()
            if (missing := self._absent_columns(spec, folder))
        }
        scans = self._scans(
            spec,
            [folder for day, folder in folders.items() if day not in missing_by_day],
        )
        if not scans:
            return (
                create_empty_dataframe(self.spark, spec.schema).toDF(
                    *spec.source_columns
                ),
                missing_by_day,
            )
        dfs = [source_columns(scan, spec) for scan in scans]
        return dfs[0] if len(dfs) == 1 else _union_as_strings(dfs, spec), missing_by_day

    def land(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to their `date` partitions. A large day is split along its input partitions."""
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            df.count() // _ROWS_PER_LANDING_TASK,
        )
        writer = df.repartition(
            num_partitions, PARTITION_DATE_FIELD.source, spark_partition_id()
        ).write.partitionBy(PARTITION_DATE_FIELD.source)
        writer.options(**PARQUET_OPTIONS).mode("append").parquet(
            (self._root / spec.name).path
        )

    def _absent_columns(self, spec: TableSpec, partition_folder: Folder) -> list[str]:
        """Return a partition's missing columns. All footers are read only if the first file lacks a column."""
        required_columns = [
            name for name in spec.source_columns if name != PARTITION_DATE_FIELD.source
        ]
        if partition_folder.first_file_has(required_columns):
            return []
        columns_per_scan = [
            {name.lower() for name in scan.columns}
            for scan in self._scans(spec, [partition_folder])
        ]
        return [
            name
            for name in required_columns
            if any(name.lower() not in names for names in columns_per_scan)
        ]

    def _scans(self, spec: TableSpec, entries: Sequence[Folder]) -> list[DataFrame]:
        """Return one scan per group of consecutive partitions, or files within one, with compatible schemas.

        The groups are found by bisection, so a single type change takes only a few read attempts.
        """
        reader = self.spark.read.options(
            basePath=(self._root / spec.name).path, mergeSchema=True
        )
        try:
            return (
                [reader.parquet(*(entry.path for entry in entries))] if entries else []
            )
        except (Py4JJavaError, PySparkException) as error:
            if "UNABLE_TO_INFER_SCHEMA" in str(error):
                return []
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                log.error(
                    "%s: cannot open %s to %s",
                    spec.name,
                    entries[0].path,
                    entries[-1].path,
                )
                raise
        if len(entries) == 1:
            entries = [
                entries[0] / name
                for name in entries[0].names()
                if not name.startswith(("_", "."))
            ]
        mid = len(entries) // 2
        return self._scans(spec, entries[:mid]) + self._scans(spec, entries[mid:])


def _parse_partition_date(folder_name: str) -> date | None:
    match = _PARTITION_DIR_PATTERN.fullmatch(folder_name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def _union_as_strings(dfs: Sequence[DataFrame], spec: TableSpec) -> DataFrame:
    conflicting_fields = [
        f for f in spec.fields if len({df.schema[f.source].dataType for df in dfs}) > 1
    ]
    aligned_dfs = []
    for df in dfs:
        for field in conflicting_fields:
            stored_type = df.schema[field.source].dataType
            if not isinstance(stored_type, StringType):
                string_col = format_as_raw_text(
                    col(field.source), stored_type, field.data_type
                )
                df = df.withColumn(field.source, string_col)
        aligned_dfs.append(df)
    return union_all(aligned_dfs)
