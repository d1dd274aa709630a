"""Split documents into pieces and pack the pieces into as few sequences as possible.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer than
a sequence are split. Pieces are hash-partitioned into partitions of bounded size, and each partition
is packed with best-fit decreasing. A partition that meets its lower bound is provably optimal. The
others exchange their underfilled sequences and repack them; an optimal partition contributes only its
emptiest sequence, since its bound was rounded up. Only lengths are exchanged, never tokens.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from ledgerloom.llm import ragged
from ledgerloom.llm.bpe.coding import TOKENIZER_CHUNK_BYTES
from ledgerloom.llm.bpe.tokenizer import BpeTokenizer
from ledgerloom.llm.chunks import map_documents
from ledgerloom.llm.frames import hash_bucket, num_partitions_for
from ledgerloom.llm.packing.bins import best_fit_decreasing, lower_bound
from ledgerloom.operators.reshape import union_all
from ledgerloom.storage import ScratchDir, freeze

_PLAN_SCHEMA = "item long, length long, sequence_id long, offset long, partition long, exchanged boolean"


class PackingResult(NamedTuple):
    """The packed `pieces`, the number of `sequences`, and a `lower_bound` on that number for any packing."""

    pieces: DataFrame
    sequences: int
    lower_bound: int


def split_into_pieces(
    documents: DataFrame, tokenizer: BpeTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it so only the first piece can be shorter than `capacity`.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, its `length`, and its `ids`
    as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only `end_id`.
    """

    def split_batch(batch: pa.RecordBatch) -> list:
        encoded = tokenizer.encode(batch["text"])
        token_counts = ragged.list_lengths(encoded)
        ids = np.insert(
            encoded.flatten().to_numpy(), ragged.offsets(token_counts)[1:], end_id
        ).astype("<u4")
        full_pieces, remainder = np.divmod(token_counts, capacity)
        doc_idx = ragged.row_indices(full_pieces + 1)
        piece_idx = ragged.positions_in_row(full_pieces + 1)
        ends = remainder[doc_idx] + 1 + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        return [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            ends - lengths,
            lengths,
            ragged.to_binary_array(ids, lengths),
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_documents(
        documents, split_batch, schema, chunk_bytes=TOKENIZER_CHUNK_BYTES
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_partition: int = 50_000
) -> PackingResult:
    """Assign a `sequence_id` and an `offset` to each row. Every `length` must be between 1 and `capacity`.

    Pieces in a sequence are contiguous from offset 0. Existing `sequence_id` and `offset` columns are
    replaced, and duplicate rows are packed separately. Exchange rounds continue while they reduce the
    number of sequences; a repacking that would increase it is discarded.
    """
    with ScratchDir(pieces.sparkSession) as scratch:
        item_id = monotonically_increasing_id().alias("item")
        items = scratch.freeze(
            pieces.select(struct("*").alias("row"), col("length").cast("long"), item_id)
        )
        counts = _length_histogram(items, capacity)
        unpacked = items.filter(col("length") < capacity).select(
            "item", "length", col("item").alias("sequence_id")
        )
        plan, num_saved = _pack_and_exchange(
            unpacked, int(counts[:-1].sum()), capacity, pieces_per_partition, scratch
        )
        packed_row = (
            col("row")
            .withField("sequence_id", coalesce("sequence_id", "item"))
            .withField("offset", coalesce("offset", lit(0)))
        )
        packed = (
            items.join(plan.drop("length"), "item", "left")
            .select(packed_row.alias("row"))
            .select("row.*")
        )
        return PackingResult(
            freeze(packed), int(counts.sum()) - num_saved, lower_bound(counts)
        )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its pieces' `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _length_histogram(items: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in items.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")
    return counts


def _pack_and_exchange(
    pending: DataFrame,
    num_items: int,
    capacity: int,
    partition_size: int,
    scratch: ScratchDir,
) -> tuple[DataFrame, int]:
    """Pack items that each start in their own sequence. Return the final plan and the number of sequences saved."""
    finalized = []
    num_saved = 0
    num_sequences = num_items
    while True:
        partition = hash_bucket(
            num_partitions_for(num_items, partition_size),
            "sequence_id",
            lit(len(finalized)),
        )
        grouped = pending.withColumn("partition", partition).groupBy("partition")
        plan = scratch.freeze(
            grouped.applyInArrow(
                lambda table: _repack_partition(table, capacity), _PLAN_SCHEMA
            )
        )
        is_exchanged = col("exchanged")
        is_sequence_start = col("offset") == 0
        stats = plan.agg(
            count_if(is_sequence_start).alias("sequences"),
            count_if(is_exchanged & is_sequence_start).alias("offered_sequences"),
            count_if(is_exchanged).alias("offered_items"),
            F.min(when(is_exchanged, col("partition"))).alias("first_offering"),
            F.max(when(is_exchanged, col("partition"))).alias("last_offering"),
        ).first()
        num_saved += num_sequences - stats.sequences
        if (
            stats.sequences == num_sequences
            or stats.first_offering == stats.last_offering
        ):
            return union_all([*finalized, plan]), num_saved
        finalized.append(plan.filter(~is_exchanged))
        pending = plan.filter(is_exchanged)
        num_items = stats.offered_items
        num_sequences = stats.offered_sequences


def _repack_partition(table: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition that contains only whole sequences. Each sequence takes the id of its first item."""
    table = table.sort_by("item")
    item_ids = table["item"].to_numpy()
    lengths = table["length"].to_numpy()
    current_bins = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)
    items_per_bin = np.bincount(bins)
    exceeds_bound = len(items_per_bin) > lower_bound(
        np.bincount(lengths, minlength=capacity + 1)
    )

    order = np.argsort(bins, kind="stable")
    item_ids = item_ids[order]
    lengths = lengths[order]
    first_idx = np.repeat(ragged.offsets(items_per_bin)[:-1], items_per_bin)
    starts = ragged.offsets(lengths)[:-1]
    loads = ragged.row_sums(lengths, items_per_bin)
    should_exchange = (loads < capacity) & (
        exceeds_bound | (np.arange(len(loads)) == loads.argmin())
    )
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": item_ids[first_idx],
            "offset": starts - starts[first_idx],
            "partition": table["partition"],
            "exchanged": np.repeat(should_exchange, items_per_bin),
        }
    )
