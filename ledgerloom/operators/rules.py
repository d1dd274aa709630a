"""Row-level validation rules: flag invalid rows, count violations and reject batches."""

import logging
import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, count_if, expr, lit, when

from ledgerloom.errors import RejectedRowsError
from ledgerloom.functions.rows import join_matching_names
from ledgerloom.operators.cleaning import BAD_COLUMNS
from ledgerloom.operators.schema_gate import check_schema
from ledgerloom.spec import Rule, TableSpec
from ledgerloom.storage import ScratchDir, Staged

log = logging.getLogger(__name__)

BROKEN_RULES_COLUMN = "broken_rules"

# Checked before the table's own rules when rows were cleaned with `Unreadable.FLAG`.
UNREADABLE_RULE = Rule(
    name="unreadable",
    counter="unreadable_rows",
    broken_when=f"{BAD_COLUMNS} != ''",
    columns=(BAD_COLUMNS,),
    message="a cell is unreadable",
)


def broken_rules(spec: TableSpec) -> Column:
    """Return the comma-separated names of the rules a row violates, in spec order."""
    return join_matching_names(
        {rule.name: expr(rule.broken_when) for rule in spec.rules}
    )


def is_invalid_row(df: DataFrame, spec: TableSpec) -> Column:
    """Return whether a row violates a rule or has a value flagged as unreadable. Never null."""
    conditions = (expr(rule.broken_when) for rule in _get_applicable_rules(df, spec))
    return reduce(operator.or_, conditions, lit(False)).eqNullSafe(True)


def split_valid_invalid(
    df: DataFrame, spec: TableSpec, scratch: ScratchDir
) -> tuple[Staged, DataFrame]:
    """Return the valid rows, staged for publishing, and the invalid rows with a `broken_rules` column.

    `df` is evaluated once, so each row appears in exactly one output.
    """
    is_invalid = is_invalid_row(df, spec)
    derived_cols = (
        when(~is_invalid, build_expr()).alias(name)
        for name, build_expr in spec.derived.items()
    )
    staged_invalid, staged_valid = scratch.stage_apart(
        df.select("*", *derived_cols), is_invalid
    )
    violated_rules = broken_rules(spec).alias(BROKEN_RULES_COLUMN)
    return staged_valid.narrowed(spec.loaded_columns), staged_invalid.rows.select(
        *df.columns, violated_rules
    )


def violation_counters(rules: Sequence[Rule]) -> list[Column]:
    """Return one aggregate per rule that counts violating rows, yielding 0 for empty input."""
    return [count_if(expr(rule.broken_when)).alias(rule.counter) for rule in rules]


def count_violations(
    df: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count the cleaned rows (`rows_clean`) and each rule's violations in a single pass."""
    return df.groupBy(*by).agg(
        count("*").alias("rows_clean"),
        *violation_counters(_get_applicable_rules(df, spec)),
    )


def build_rejection_error(counts: Row, spec: TableSpec) -> RejectedRowsError | None:
    """Build an error listing every violated rule in a `count_violations` row, or return None if there are none."""
    counts_by_name = counts.asDict()
    violated_rules = [
        rule
        for rule in (UNREADABLE_RULE, *spec.rules)
        if counts_by_name.get(rule.counter)
    ]
    if not violated_rules:
        return None
    messages = (
        f"{rule.message} in {counts_by_name[rule.counter]} of {counts.rows_clean} rows"
        for rule in violated_rules
    )
    violations = {rule.name: counts_by_name[rule.counter] for rule in violated_rules}
    return RejectedRowsError(f"{spec.name}: {'; '.join(messages)}", violations)


def validate(df: DataFrame, spec: TableSpec) -> None:
    """Raise a `ValueError` unless the cleaned rows match the declared schema and pass every rule."""
    check_schema(df, spec)
    if _get_applicable_rules(df, spec) and (
        error := build_rejection_error(count_violations(df, spec).first(), spec)
    ):
        log.error("%s", error)
        raise error


def require_readable(df: DataFrame, spec: TableSpec) -> None:
    """Like `validate`, but check only the schema and unreadable values."""
    validate(df, replace(spec, rules=()))


def _get_applicable_rules(df: DataFrame, spec: TableSpec) -> tuple[Rule, ...]:
    return (UNREADABLE_RULE, *spec.rules) if BAD_COLUMNS in df.columns else spec.rules
