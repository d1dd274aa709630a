"""Builders for small test exports. All hashes, addresses and amounts are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.sources.deliveries import RAW_TABLES, TEXT_TABLES, SourceTable

BASE_TIME = datetime(2026, 1, 1, tzinfo=UTC)


def at_minute(number: float) -> datetime:
    """Return the timestamp `number` minutes after `BASE_TIME`."""
    return BASE_TIME + timedelta(minutes=number)


def block(number: int | None = 1, **cells) -> dict:
    """Build a raw block record that passes all validation rules, then apply the given overrides."""
    return {
        "date": "2026-01-01",
        "number": number,
        "hash": f"0xb{number}",
        "miner": "0xm",
        "difficulty": 7.0,
        "total_difficulty": 70.0,
        "size": 640,
        "gas_limit": 90_000,
        "gas_used": 42_000,
        "base_fee_per_gas": 21,
        "transaction_count": 2,
        "timestamp": int(BASE_TIME.timestamp()),
        "parent_hash": f"0xb{(number or 0) - 1}",
        "last_modified": BASE_TIME,
    } | cells


def transaction(name: int | str = 1, **cells) -> dict:
    """Build a raw transaction record that passes all validation rules, then apply the given overrides."""
    return {
        "hash": f"0xt{name}",
        "nonce": 3,
        "from_address": "0xa",
        "to_address": "0xb",
        "value": 5.0,
        "gas": 50_000,
        "gas_price": 25,
        "receipt_gas_used": 21_000,
        "max_priority_fee_per_gas": 4,
        "max_fee_per_gas": 40,
        "transaction_type": 2,
        "receipt_status": 1,
        "receipt_contract_address": None,
        "block_hash": "0xb1",
        "date": "2026-01-01",
        "block_number": 1,
        "transaction_index": 0,
        "block_timestamp": int(BASE_TIME.timestamp()),
        "last_modified": BASE_TIME,
    } | cells


def generate_transactions(count: int, addresses: int, **cells) -> list[dict]:
    """Generate raw transaction records spanning five days, with random full-length hashes and addresses."""
    rng = random.Random(1)
    address_pool = [f"0x{rng.randbytes(20).hex()}" for _ in range(addresses)]
    block_hashes = [f"0x{rng.randbytes(32).hex()}" for _ in range(0, count, 10)]
    return [
        transaction(
            hash=f"0x{rng.randbytes(32).hex()}",
            from_address=rng.choice(address_pool),
            to_address=rng.choice(address_pool),
            block_hash=block_hashes[n // 10],
            date=f"2026-01-0{1 + 5 * n // count}",
            **cells,
        )
        for n in range(count)
    ]


def contract(address: str | None = "0xc", **cells) -> dict:
    """Build a raw contract record with the given overrides."""
    defaults = {"bytecode": "0x6001", "date": "2026-01-01", "block_number": 1}
    return {"address": address, **defaults, "last_modified": BASE_TIME} | cells


def as_text(row: dict, **cells) -> dict:
    """Convert a row's non-null values to strings, as in a text export, then apply the given overrides."""
    return {
        name: None if value is None else str(value) for name, value in row.items()
    } | cells


def make_arrow_table(source_table: SourceTable, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(source_table.schema))


def make_source_df(
    spark: SparkSession, source_table: SourceTable, *rows: dict
) -> DataFrame:
    """Create a DataFrame from the rows using the source table's schema."""
    return spark.createDataFrame(
        make_arrow_table(source_table, list(rows)), source_table.schema
    )


def write_export(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write the five tables of a flat export. Omitted tables are written empty."""
    for source_table in (*RAW_TABLES, *TEXT_TABLES):
        table = make_arrow_table(source_table, rows_by_table.get(source_table.name, []))
        pq.write_table(table, folder / f"{source_table.name}.parquet")
    return str(folder)
