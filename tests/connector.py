"""A fake warehouse connector for tests that supports only reads and appends."""

import uuid
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from ledgerloom import TableSpec, Warehouse
from ledgerloom.operators.cleaning import warehouse_schema


def make_connector_warehouse(
    spark: SparkSession, folder: Path, specs: Iterable[TableSpec]
) -> Warehouse:
    """Create a warehouse with an empty table per spec. The classes are local so they are pickled by value."""

    class Table(DataSourceReader, DataSourceArrowWriter):
        def __init__(self, options):
            self.folder = Path(options["folder"], options["dbtable"])
            self.columns = pq.read_schema(self.folder / "empty.parquet")

        def read(self, partition):
            return iter(pq.read_table(self.folder, schema=self.columns).to_batches())

        def write(self, iterator):
            for batch in iterator:
                pq.write_table(
                    pa.table(batch).select(self.columns.names),
                    self.folder / f"{uuid.uuid4()}.parquet",
                )
            return WriterCommitMessage()

    class AppendOnly(DataSource):
        def schema(self):
            return from_arrow_schema(Table(self.options).columns)

        def reader(self, schema):
            return Table(self.options)

        def writer(self, schema, overwrite):
            if overwrite:
                raise PermissionError("this warehouse only appends")
            return Table(self.options)

    for spec in specs:
        (folder / spec.target).mkdir(parents=True)
        empty_table = to_arrow_schema(warehouse_schema(spark, spec)).empty_table()
        pq.write_table(empty_table, folder / spec.target / "empty.parquet")
    spark.dataSource.register(AppendOnly)
    return Warehouse(spark, "AppendOnly", {"folder": str(folder)})
