"""Validate hex-encoded contract bytecode and parse it into instructions.

Each byte is an opcode, except that the PUSH opcodes 0x60 to 0x7f are followed by 1 to 32 operand bytes.
This is a regular language, so it can be decoded in a single left-to-right regex pass inside the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    substr,
    unhex,
)

_FIRST_PUSH = 0x60
_PUSH_ADDRESS = 0x73
_LAST_PUSH = 0x7F
_ADDRESS_DIGITS = 40

# An operand truncated by the end of the bytecode matches the remaining digits.
_PUSH_PATTERNS = (
    f"{opcode:02x}.{{0,{2 * (opcode - _FIRST_PUSH + 1)}}}+"
    for opcode in range(_FIRST_PUSH, _LAST_PUSH + 1)
)
_INSTRUCTION_PATTERN = f"(?s:[^67].|{'|'.join(_PUSH_PATTERNS)})"


def is_valid_bytecode(text: Column, min_bytes: int = 1) -> Column:
    """Check that text is 0x followed by at least `min_bytes` whole bytes of upper- or lowercase hex."""
    length = octet_length(text)
    return (
        (length >= 2 + 2 * min_bytes)
        & (length % 2 == 0)
        & text.rlike(r"\A0x\p{XDigit}*+\z")
    )


def bytecode_hash(bytecode: Column) -> Column:
    """Return the SHA-256 of the lowercased bytecode, used to match clones without shuffling the full text."""
    return sha2(lower(bytecode), 256)


def parse_instructions(bytecode: Column) -> Column:
    """Split valid bytecode into instructions, each a hex string of its opcode and operand."""
    return regexp_extract_all(_hex_digits(bytecode), lit(_INSTRUCTION_PATTERN), 0)


def extract_pushed_addresses(bytecode: Column) -> Column:
    """Extract the distinct addresses, without 0x, that valid bytecode pushes as complete 20-byte operands."""
    push_opcode = f"{_PUSH_ADDRESS:02x}"
    address_pattern = rf"\G(?:(?!{push_opcode}){_INSTRUCTION_PATTERN})*+{push_opcode}(.{{{_ADDRESS_DIGITS}}})"
    return array_distinct(
        regexp_extract_all(_hex_digits(bytecode), lit(address_pattern), 1)
    )


def bytecode_to_binary(bytecode: Column) -> Column:
    """Decode valid bytecode from hex to binary."""
    return unhex(_hex_digits(bytecode))


def _hex_digits(bytecode: Column) -> Column:
    return lower(substr(bytecode, lit(3)))
