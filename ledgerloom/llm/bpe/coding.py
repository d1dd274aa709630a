"""Encode documents as token ids and decode them, in a single pass without a shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm import ragged
from ledgerloom.llm.bpe.tokenizer import BpeTokenizer
from ledgerloom.llm.chunks import chunk_slices, map_documents

# Larger chunks have a higher share of duplicate words, which only need to be merged once.
TOKENIZER_CHUNK_BYTES = 4 << 20

_IDS_PER_CHUNK = 1 << 20


def encode(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each row's `doc_id` and token `ids`. Null or empty text produces an empty array."""

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        return [chunk["doc_id"], tokenizer.encode(chunk["text"])]

    return map_documents(
        documents,
        encode_chunk,
        "doc_id long, ids array<int>",
        chunk_bytes=TOKENIZER_CHUNK_BYTES,
    )


def decode(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return each row's `doc_id` and decoded `text`, which is empty for null `ids`. Unknown ids are skipped."""

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(
                ragged.list_lengths(batch["ids"]), _IDS_PER_CHUNK
            ):
                chunk = batch[row_slice]
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": tokenizer.decode(chunk["ids"])}
                )

    typed_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return typed_df.mapInArrow(decode_batches, "doc_id long, text string")


def round_trip(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Like `encode`, but also return the `decoded` text, which shows where tokenization is lossy."""

    def round_trip_chunk(chunk: pa.RecordBatch) -> list:
        ids = tokenizer.encode(chunk["text"])
        return [chunk["doc_id"], ids, tokenizer.decode(ids)]

    schema = "doc_id long, ids array<int>, decoded string"
    return map_documents(
        documents, round_trip_chunk, schema, chunk_bytes=TOKENIZER_CHUNK_BYTES
    )
