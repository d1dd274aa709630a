"""Generator for a small synthetic ledger with frequent edge cases and data quality problems.

Keys are drawn from small pools to produce duplicates, ties and conflicting rows. The data is skewed:
one sender and one block account for about a third of the transactions. Any column except `date` and
`last_modified` may hold null, malformed or extreme values. Block heights and transaction indexes
cross powers of two to exercise the band boundaries of banded operators.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.exports import as_text

_START_TIME = datetime(2025, 12, 26, tzinfo=UTC)
_FIRST_HEIGHT = 2**16 - 60
_NUM_BLOCKS = 150
_MAX_BIGINT = 2**63 - 1
_NAN, _INFINITY = float("nan"), float("inf")

_INVALID_DATES = [
    "2026-02-30",
    "2026-1-5",
    "2026/01/05",
    "unknown",
    "0000-01-01",
    "2026-01-05\n",
    "",
    " ",
]
_BAD_NUMBERS = [
    *(
        "",
        " ",
        "N/A",
        "null",
        "1,200",
        "0x12",
        "7 wei",
        "12d",
        "1_0",
        "\t5",
        "5\n",
        "٣",
        "--1",
        ".",
    ),
    *(
        "12.5",
        "12.0",
        "12.",
        ".5e1",
        "12e3",
        "1.25E+2",
        "1.255E+2",
        "100e-2",
        "1e-2",
        "0e99999999999",
    ),
    *(
        "NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "inf",
        "e5",
        "1e",
        "1e37",
        "1e38",
        "-0",
        "+007",
        " 42 ",
    ),
    *(
        str(_MAX_BIGINT),
        str(_MAX_BIGINT + 1),
        str(-_MAX_BIGINT - 1),
        "9" * 38,
        "9" * 39,
        "0" * 45 + "1",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five source tables, keyed by table name."""
    return _LedgerGenerator(seed).tables()


class _LedgerGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        self.addresses = [self.hex(20) for _ in range(40)]
        chain = self.chain()
        blocks = self.deliver(chain)
        transactions = self.deliver([self.transaction(chain) for _ in range(1200)])
        return {
            "raw_blocks": blocks,
            "raw_transactions": transactions,
            "raw_contracts": self.deliver(self.contracts(chain)),
            "text_blocks": self.as_text_export(
                chain + [self.block(n, None) for n in range(-9, 0)]
            ),
            "text_transactions": self.as_text_export(self.sample(transactions, 900)),
        }

    def hex(self, num_bytes: int) -> str:
        return "0x" + self.randbytes(num_bytes).hex()

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def block(self, height_offset: int, parent: dict | None) -> dict:
        block_time = _START_TIME + timedelta(
            hours=6 * height_offset, seconds=self.choice([0, 0, 1, -1, 900])
        )
        return {
            "date": block_time.date().isoformat(),
            "number": self.rarely(
                _FIRST_HEIGHT + height_offset, _FIRST_HEIGHT, -3, 2**40, _MAX_BIGINT
            ),
            "hash": self.hex(32),
            "miner": self.choice(self.addresses[:3]),
            "difficulty": self.rarely(2.5e15, _NAN, 0.0, -0.0),
            "total_difficulty": self.rarely(3.1e22, _INFINITY),
            "size": self.randint(500, 503),
            "gas_limit": self.rarely(200_000, 0, 10),
            "gas_used": self.rarely(self.choice([20_000, 63_000, 100_000]), 0),
            "base_fee_per_gas": self.rarely(self.randint(195, 205), 0, -5, 10**15),
            "transaction_count": self.rarely(self.randint(1, 7), 0, -1, 150),
            "timestamp": self.rarely(
                int(block_time.timestamp()), -1, -62135596800, 253402300800, _MAX_BIGINT
            ),
            "parent_hash": parent and parent["hash"],
            "last_modified": block_time,
        }

    def chain(self) -> list[dict]:
        blocks, parent = [], None
        for height_offset in range(_NUM_BLOCKS):
            fork_tip = parent
            for fork_depth in range(self.rarely(0, 1, 2, 3, 9)):
                fork_tip = self.block(height_offset + fork_depth, fork_tip)
                blocks.append(fork_tip)
            parent = self.block(height_offset, parent)
            blocks.append(parent)
        return blocks

    def transaction(self, chain: list[dict]) -> dict:
        block = self.choice(chain)
        use_hot_key = self.random() < 0.3
        sender = self.choice([*self.addresses[5:7], self.choice(self.addresses)])
        recipient = self.choice([self.addresses[5], self.choice(self.addresses)])
        index = 1024 + self.randint(-70, 70) if use_hot_key else self.randint(0, 5)
        return {
            "hash": self.hex(32),
            "nonce": self.rarely(self.randint(0, 30), -1, _MAX_BIGINT, 2**40),
            "from_address": self.rarely(sender, self.hex(20)),
            "to_address": self.addresses[6] if use_hot_key else recipient,
            "value": self.rarely(
                self.randint(1, 99) * 1e17, 0.0, -0.0, -4.0, _NAN, _INFINITY
            ),
            "gas": self.rarely(self.choice([21_000, 80_000]), 0, -1, _MAX_BIGINT),
            "gas_price": self.rarely(
                self.randint(190, 230), 0, -7, 2**53 + 1, _MAX_BIGINT
            ),
            "receipt_gas_used": self.rarely(
                self.choice([21_000, 42_000]), 0, -1, 10**14
            ),
            "max_priority_fee_per_gas": self.rarely(
                self.randint(1, 20), 500, _MAX_BIGINT
            ),
            "max_fee_per_gas": self.rarely(self.randint(200, 240), _MAX_BIGINT),
            "transaction_type": self.randint(0, 2),
            "receipt_status": self.rarely(self.choice([1, 1, 1, 1, 0]), 2, -1),
            "receipt_contract_address": self.rarely(None, *self.addresses[25:]),
            "block_hash": self.rarely(
                (chain[20] if use_hot_key else block)["hash"], self.hex(32)
            ),
            "date": block["date"],
            "block_number": self.rarely(block["number"], 17),
            "transaction_index": self.rarely(index, -1, _MAX_BIGINT, -_MAX_BIGINT - 1),
            "block_timestamp": block["timestamp"],
            "last_modified": block["last_modified"],
        }

    def contracts(self, chain: list[dict]) -> list[dict]:
        address_hexes = [address[2:] for address in self.addresses[4:10]]
        instructions = [
            *(f"73{a}" for a in address_hexes),
            f"7f73{address_hexes[0]}{'00' * 11}",
            "6073",
            "5f",
            "80",
            "ff",
        ]
        suffixes = ["", "", "7f00", "60", f"73{address_hexes[1][:-2]}"]
        bytecodes = [
            "0x",
            "0x6",
            "0xzz",
            *(self.hex(self.randint(1, 80)) for _ in range(8)),
        ]
        bytecodes += [
            "0x" + "".join(self.choices(instructions, k=4)) + self.choice(suffixes)
            for _ in range(12)
        ]
        return [
            {
                "address": self.choice(
                    [self.addresses[6], *self.choices(self.addresses[4:32], k=2)]
                ),
                "bytecode": self.choice([bytecodes[-1], self.choice(bytecodes)]),
                "date": block["date"],
                "block_number": block["number"],
                "last_modified": block["last_modified"],
            }
            for block in self.choices(chain, k=220)
        ]

    def deliver(self, rows: list[dict]) -> list[dict]:
        """Randomly drop and duplicate rows, corrupting and delaying each copy independently."""
        raw_rows = []
        for row in rows:
            for _ in range(self.choice([0, *[1] * 20, 2, 2, 2, 3])):
                delay = self.choice(
                    [0, 0, 0.5, 60, 3600, 3600.001, -30, 86_400, 25 * 86_400]
                )
                raw_row = {name: self.damage(value) for name, value in row.items()}
                raw_row["date"] = self.rarely(
                    row["date"], "2026-01-16", "2025-12-31", *_INVALID_DATES
                )
                raw_row["last_modified"] = row["last_modified"] + timedelta(
                    seconds=delay
                )
                raw_rows.append(raw_row)
        self.shuffle(raw_rows)
        return raw_rows

    def damage(self, value):
        if self.random() < 0.02:
            return None
        if not isinstance(value, str):
            return value
        padded = f"  {value} "
        uppercased = "0x" + value[2:].upper()
        malformed = (
            "",
            "  ",
            value.upper(),
            f"{value}\n",
            f"\t{value}",
            f"\xa0{value}",
            "0xÄ😀",
            "0x\uffff",
        )
        return self.rarely(value, *[padded] * 8, uppercased, uppercased, *malformed)

    def as_text_export(self, rows: list[dict]) -> list[dict]:
        text_rows = []
        for row in rows:
            text_row = as_text(row)
            for name, value in row.items():
                if isinstance(value, int | float):
                    error_rate = 0.3 if name in ("value", "difficulty") else 0.04
                    text_row[name] = (
                        self.choice(_BAD_NUMBERS)
                        if self.random() < error_rate
                        else text_row[name]
                    )
                elif isinstance(value, str):
                    text_row[name] = self.damage(value)
            text_rows += [text_row] * self.rarely(1, 2)
        return text_rows
