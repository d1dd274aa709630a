"""Parse and cast raw values to their declared types.

Each parser returns null for invalid input and never raises, with or without ANSI mode. Strings
must match a regex first, because Spark's casts accept more than an export should contain:
`12d` as a double, `2026-1-5` as a date, or a number padded with tabs.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract,
    repeat,
    rtrim,
    timestamp_seconds,
    translate,
    trim,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    TimestampType,
)

from ledgerloom.functions.amounts import WEI

# The epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

# Capture groups: sign, integer part, fractional part, exponent.
_NUMBER_PATTERN = r"([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?"
_AMOUNT_PATTERN = rf"\A *{_NUMBER_PATTERN} *\z"
_DOUBLE_PATTERN = rf"\A *(?:{_NUMBER_PATTERN}|NaN|[+-]?Infinity) *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_bigint(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a number with an optional fraction and exponent, NaN or Infinity as a double."""
    return when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_wei(text: Column) -> Column:
    """Parse an integer of up to 38 digits, written as `125`, `125.0` or `1.25E+2`, for example.

    A cast would round `12.5` to 13, so the decimal point is shifted in the string instead.
    Values with a nonzero fractional part return null.
    """
    sign, integer_part, fraction, exponent_text = (
        regexp_extract(text, _AMOUNT_PATTERN, g) for g in (1, 2, 3, 4)
    )
    trimmed_digits = rtrim(concat(integer_part, fraction), lit("0"))
    significant_digits = ltrim(trimmed_digits, lit("0"))
    exponent = (
        when(exponent_text == "", 0)
        .otherwise(exponent_text.try_cast("int"))
        .cast("bigint")
    )
    num_trailing_zeros = exponent + length(integer_part) - length(trimmed_digits)
    expanded_text = concat(
        sign, significant_digits, repeat(lit("0"), num_trailing_zeros.cast("int"))
    )
    return (
        when(text.rlike(r"\A[0-9]{1,38}\z"), text)
        .when(~text.rlike(_AMOUNT_PATTERN), None)
        .when(significant_digits == "", "0")
        .when(
            num_trailing_zeros.between(0, WEI.precision - length(significant_digits)),
            expanded_text,
        )
        .cast(WEI)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z, with a fast path for the common all-ASCII case."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999.

    The conversion avoids local time strings, so the repeated hour at the end of DST stays unambiguous.
    """
    in_range = epoch_seconds.between(FIRST_SECOND, LAST_SECOND)
    return timestamp_seconds(when(in_range, epoch_seconds))


_TEXT_PARSERS = {
    LongType(): parse_bigint,
    DoubleType(): parse_double,
    WEI: parse_wei,
    DateType(): parse_day,
    TimestampType(): lambda text: epoch_to_timestamp(parse_bigint(text)),
}


def cast_cell(column: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column from any source type to the target type, trimming spaces from strings."""
    if isinstance(target_type, StringType):
        return trim(
            column if isinstance(source_type, StringType) else column.cast("string")
        )
    if isinstance(source_type, StringType) and target_type in _TEXT_PARSERS:
        return _TEXT_PARSERS[target_type](column)
    if _is_epoch_cast(source_type, target_type):
        return epoch_to_timestamp(column.try_cast("bigint"))
    return column if source_type == target_type else column.try_cast(target_type)


def format_as_raw_text(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Format a typed column as a string that `cast_cell` parses back to the same value."""
    value = cast_cell(column, source_type, target_type)
    if isinstance(target_type, TimestampType):
        value = unix_seconds(value)
    if cast_can_fail(source_type, target_type):
        return coalesce(value.cast("string"), column.cast("string"))
    return value.cast("string")


def cast_can_fail(source_type: DataType, target_type: DataType) -> bool:
    """Return whether a null from `cast_cell` can indicate a malformed value.

    A number that is too large for a timestamp is treated as an unknown time, not as malformed.
    """
    needs_no_parsing = source_type == target_type or isinstance(target_type, StringType)
    return not (needs_no_parsing or _is_epoch_cast(source_type, target_type))


def _is_epoch_cast(source_type: DataType, target_type: DataType) -> bool:
    return isinstance(target_type, TimestampType) and isinstance(
        source_type, NumericType
    )
