"""Tests for `IdSet` against plain Python membership checks."""

from collections import Counter

import pytest

from ledgerloom.llm import frames
from ledgerloom.llm.id_sets import IdSet

IDS = [None, None, -(2**63), -65, -64, -1, 0, 1, 1, 62, 63, 64, 127, 2**40, 2**63 - 1]


def make_id_set(spark, ids) -> IdSet:
    return IdSet.of(spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long"))


@pytest.mark.parametrize(
    "broadcast_rows", [frames.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    "members", [[], IDS[::2], IDS[3::2] * 2], ids=["empty", "with null", "repeated"]
)
def test_membership_is_exact(spark, configure, monkeypatch, members, broadcast_rows):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = [(doc_id, "w", 7, "stale") for doc_id in IDS]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, word string, bits int, found string"
    )
    id_set = make_id_set(spark, members)

    def collect_row_counts(df) -> Counter:
        return Counter(map(tuple, df.collect()))

    assert collect_row_counts(id_set.only(documents_df)) == Counter(
        row for row in rows if row[0] in members
    )
    assert collect_row_counts(id_set.without(documents_df)) == Counter(
        row for row in rows if row[0] not in members
    )
    assert collect_row_counts(id_set.mark(documents_df, "found")) == Counter(
        (*row[:3], row[0] in members) for row in rows
    )


def test_dense_ids_use_one_bit_each(spark):
    assert IdSet.of(spark.range(64_000).toDF("doc_id")).words.count() == 1_000
