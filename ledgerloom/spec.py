"""Declarative table specifications.

A spec is plain data and needs no Spark session. Specs drive every load, validation and stream, so
adding a table or changing a rule takes only a new spec (see `dataclasses.replace`), not new code.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql.types import DataType, DateType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A cleaned column. Its type determines how raw values are parsed (see `functions.cells`)."""

    name: str
    data_type: DataType
    delivered_as: str | None = None

    @property
    def source(self) -> str:
        """The column's name in the source data."""
        return self.delivered_as or self.name


PARTITION_DATE_FIELD = Field("partition_date", DateType(), delivered_as="date")


@dataclass(frozen=True)
class Rule:
    """A data quality rule. A row fails if `broken_when` is true and passes if it is false or null."""

    name: str
    counter: str
    broken_when: str
    columns: tuple[str, ...]
    message: str


@dataclass(frozen=True)
class TableSpec:
    """A table definition: source folder, warehouse name, cleaned columns, rules and derived columns."""

    name: str
    target: str
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        column_counts = Counter(self.loaded_columns)
        if duplicates := sorted(
            name for name, count in column_counts.items() if count > 1
        ):
            raise ValueError(
                f"{self.name}: columns declared more than once: {duplicates}"
            )
        for rule in self.rules:
            if unknown := sorted(set(rule.columns) - set(self.columns)):
                raise ValueError(
                    f"{self.name}: rule {rule.name} reads unknown columns {unknown}"
                )

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def loaded_columns(self) -> list[str]:
        """The warehouse table's columns: cleaned columns followed by derived columns."""
        return [*self.columns, *self.derived]

    @property
    def source_columns(self) -> list[str]:
        return [column.source for column in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.fields]
        )

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for rows rejected from `target`."""
        return f"{self.target}_QUARANTINE"

    def by_day(self) -> Self:
        """Return a spec that includes the partition date, making it part of the deduplication key."""
        return (
            self
            if PARTITION_DATE_FIELD in self.fields
            else replace(self, fields=(PARTITION_DATE_FIELD, *self.fields))
        )

    def with_type(self, name: str, data_type: DataType) -> Self:
        """Return a copy with the data type of one column changed."""
        if name not in self.columns:
            raise ValueError(f"{self.name}: no column {name}")
        fields = (
            replace(f, data_type=data_type) if f.name == name else f
            for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def with_rule(self, rule: Rule) -> Self:
        """Return a copy with `rule` added, replacing any existing rule of the same name."""
        rules_by_name = {existing.name: existing for existing in self.rules} | {
            rule.name: rule
        }
        return replace(self, rules=tuple(rules_by_name.values()))

    def without_rules(self, *names: str) -> Self:
        """Return a copy with the named rules removed."""
        return replace(
            self, rules=tuple(rule for rule in self.rules if rule.name not in names)
        )
