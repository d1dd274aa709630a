"""Exceptions raised when a load is rejected."""

from collections.abc import Mapping


class SourceMissingError(FileNotFoundError):
    """A table has no folder under the source root."""

    def __init__(self, table: str, path: str):
        super().__init__(f"{table}: no source data at {path}")
        self.table = table


class SchemaError(ValueError):
    """Declared columns are missing or have the wrong type."""


class RejectedRowsError(ValueError):
    """Rows failed validation. `violations` maps each failed check to its row count, in check order."""

    def __init__(self, message: str, violations: Mapping[str, int]):
        super().__init__(message)
        self.violations = dict(violations)
