"""Filter documents by id without shuffling their text.

Ids are stored as a bitmap, with one 64-bit word per row. The table never has more rows than there are
ids, and up to 64 times fewer when ids are dense, so it can be broadcast for tens of millions of documents.
The row count decides whether to broadcast; a larger table uses a shuffle join, with the same result.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    coalesce,
    lit,
    shiftrightunsigned,
)

from ledgerloom.llm.frames import broadcast_if_small
from ledgerloom.storage import freeze

_BIT_OFFSET_BITS = 6


@dataclass(frozen=True)
class IdSet:
    """A materialized set of integer `doc_id`s. Membership is null-safe: null matches if it was added."""

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a set from the distinct `doc_id`s in `df`."""
        word_index, bit_offset = _bitmap_position(df)
        mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
        return cls(
            broadcast_if_small(
                freeze(
                    df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
                )
            )
        )

    def only(self, documents: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set (semi join), preserving all columns."""
        return self._join(documents, "semi")

    def without(self, documents: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set (anti join), preserving all columns."""
        return self._join(documents, "anti")

    def mark(self, documents: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean membership column named `flag_col`, replacing any existing column of that name."""
        base_df = documents.drop(flag_col)
        return self._join(base_df, "left").select(
            base_df["*"], self.words["bits"].isNotNull().alias(flag_col)
        )

    def _join(self, documents: DataFrame, how: str) -> DataFrame:
        word_index, bit_offset = _bitmap_position(documents)
        is_member = (word_index == self.words["word"]) & (
            bit_get(self.words["bits"], bit_offset) == 1
        )
        return documents.join(self.words, is_member, how)


def _bitmap_position(df: DataFrame) -> tuple[Column, Column]:
    """Return the word index and bit offset of each `doc_id`. Null maps to word -1, which no other id uses."""
    doc_id = df["doc_id"].cast("long")
    word_index = coalesce(shiftrightunsigned(doc_id, _BIT_OFFSET_BITS), lit(-1))
    return word_index, coalesce(
        doc_id.bitwiseAND((1 << _BIT_OFFSET_BITS) - 1), lit(0)
    ).cast("int")
