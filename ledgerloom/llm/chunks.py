"""Run NumPy kernels over texts in chunks, so task memory does not grow with the Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm import ragged
from ledgerloom.llm.frames import text_or_empty

CHUNK_BYTES = 2 << 20

Kernel = Callable[[pa.RecordBatch], Sequence]


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(text_or_empty()).alias("text")


def chunk_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive rows into slices of about `target_size` in total.

    Rows are never split, so a slice may exceed the target by less than the size of its last row.
    """
    lengths = ragged.run_lengths(ragged.offsets(sizes)[:-1] // target_size)
    return [slice(*bounds) for bounds in pairwise(ragged.offsets(lengths))]


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    return chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def map_documents(
    documents: DataFrame,
    kernel: Kernel,
    schema_ddl: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply `kernel` to chunks of `doc_id`, `text` and `extra_cols`.

    The kernel must return one array per column in `schema_ddl`.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in text_slices(batch["text"], chunk_bytes):
                yield pa.record_batch(
                    list(kernel(batch[chunk_slice])), schema=arrow_schema
                )

    return documents.select(
        col("doc_id").cast("long"), sanitized_text(), *extra_cols
    ).mapInArrow(apply_kernel, schema)
