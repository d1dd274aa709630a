"""Validate a DataFrame's schema against a table spec without reading any data."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple, NoReturn

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from ledgerloom.errors import SchemaError
from ledgerloom.spec import TableSpec

log = logging.getLogger(__name__)


class ColumnCheck(NamedTuple):
    """A declared column's expected and actual types. `actual` is None if the column is missing."""

    name: str
    expected: DataType
    actual: DataType | None

    @property
    def status(self) -> str:
        if self.actual is None:
            return "missing"
        return "ok" if self.actual == self.expected else "wrong_type"


def compare_schema(schema: StructType, spec: TableSpec) -> list[ColumnCheck]:
    """Check each declared column by exact name, ignoring column order, extra columns and nullability."""
    return [
        ColumnCheck(
            f.name,
            f.data_type,
            schema[f.name].dataType if f.name in schema.names else None,
        )
        for f in spec.fields
    ]


def get_schema_status(checks: Iterable[ColumnCheck]) -> str:
    """Return the most severe status: 'missing', then 'types', then 'valid'."""
    statuses = {check.status for check in checks}
    if "missing" in statuses:
        return "missing"
    return "types" if "wrong_type" in statuses else "valid"


def require_columns(
    table: str, required: Sequence[str], present: Sequence[str]
) -> None:
    """Raise `SchemaError` if any required column is missing."""
    if missing := [name for name in required if name not in present]:
        _raise_schema_error(f"{table}: missing columns: {', '.join(missing)}")


def check_schema(df: DataFrame, spec: TableSpec) -> None:
    """Raise `SchemaError` for missing columns or, if none are missing, for type mismatches."""
    require_columns(spec.name, spec.columns, df.columns)
    mismatches = [
        f"{check.name} is {check.actual.simpleString()}, not {check.expected.simpleString()}"
        for check in compare_schema(df.schema, spec)
        if check.status != "ok"
    ]
    if mismatches:
        _raise_schema_error(f"{spec.name}: wrong column types: {'; '.join(mismatches)}")


def _raise_schema_error(message: str) -> NoReturn:
    log.error("%s", message)
    raise SchemaError(message)
