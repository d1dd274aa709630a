"""Builders for small test corpora. All text, clean or deliberately corrupted, is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.sources.literals import create_dataframe

_SYLLABLES = "ka lo mi re tu sa ne vi do pe an or il us en".split()
_VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for b in _SYLLABLES for a in _SYLLABLES
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row digest identity winner label vertex group weight score kept count words lines pos col "
    "item node key band start window url_key accepted is_good mean a.b"
).split()


def generate_prose(seed: int, num_words: int = 200) -> str:
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, _FREQUENCIES, k=num_words)
    sentences = (
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def generate_junk_text(seed: int, num_words: int = 200) -> str:
    corrupt = (
        lambda word: word + "$$$",
        lambda word: word.upper() + "!!",
        lambda word: word + " |",
    )[seed % 3]
    return re.sub(
        r"\S+", lambda match: corrupt(match[0]), generate_prose(seed, num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, unusual characters and very long texts."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        (None, None),
        (None, generate_prose(-4)),
        (-5, generate_prose(-5)),
        (-5, generate_prose(-5)),
        (-5, generate_prose(-6)),
        (-7, "One"),
        (
            -8,
            "ÉCOLE école\u00a0İ ΟΔΟΣ e\u0301 😀\x00\x1c 中文\u2028x\x85y <|endoftext|> it's",
        ),
        (-9, "a b\n\na b\n \n \na b\r\n#*$ <|>"),
        (2**63 - 1, generate_prose(-10, 60_000)),
        (-11, "again and " * 20_000),
        (-12, "z" * 100_000),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    base_df = create_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return base_df.select(
        *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES), "*"
    )
