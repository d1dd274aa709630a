"""Pack hex strings as binary to reduce shuffle size, since the shuffle codec can't compress random hex.

Strings of `0x` followed by lowercase hex pairs are decoded to bytes; all other strings keep their raw
bytes. A trailing tag byte records the encoding, so packing is lossless and two packed values are equal
if and only if the original strings are.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    substr,
    unhex,
    when,
)


def pack_hex_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Pack the given string columns as binary, preserving nulls."""
    return df.withColumns({name: _pack_hex(col(name)) for name in columns})


def unpack_hex_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Restore columns packed by `pack_hex_columns` to their original strings."""
    return df.withColumns({name: _unpack_hex(col(name)) for name in columns})


def _pack_hex(text: Column) -> Column:
    is_hex = (octet_length(text) % 2 == 0) & text.rlike(r"\A0x[0-9a-f]*+\z")
    packed_hex = concat(unhex(substr(text, lit(3))), lit(b"\0"))
    return when(is_hex, packed_hex).otherwise(concat(text.cast("binary"), lit(b"\1")))


def _unpack_hex(packed: Column) -> Column:
    payload = substr(packed, lit(1), length(packed) - 1)
    is_hex = substr(packed, lit(-1)) == lit(b"\0")
    return when(is_hex, concat(lit("0x"), lower(F.hex(payload)))).otherwise(
        payload.cast("string")
    )
