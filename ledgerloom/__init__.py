"""Load, validate and analyse the blocks, transactions and contracts of a public ledger with Spark."""

from ledgerloom.errors import RejectedRowsError, SchemaError, SourceMissingError
from ledgerloom.operators.cleaning import Dedup, Unreadable, clean, enrich
from ledgerloom.operators.rules import count_violations, validate
from ledgerloom.operators.schema_gate import check_schema
from ledgerloom.plans.gated_load import backfill, load_batch
from ledgerloom.session import build_session
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sources.day_folders import DayFolders, DayRange
from ledgerloom.spec import Field, Rule, TableSpec
from ledgerloom.tables import BLOCKS, CONTRACTS, TRANSACTIONS

__all__ = [
    "BLOCKS",
    "CONTRACTS",
    "TRANSACTIONS",
    "DayFolders",
    "DayRange",
    "Dedup",
    "Field",
    "RejectedRowsError",
    "Rule",
    "SchemaError",
    "SourceMissingError",
    "TableSpec",
    "Unreadable",
    "Warehouse",
    "backfill",
    "build_session",
    "check_schema",
    "clean",
    "count_violations",
    "enrich",
    "load_batch",
    "validate",
]
