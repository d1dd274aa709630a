"""Exact top-k search, in blocks of queries, over a forest of M-trees stored as a table of pages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from ledgerloom.llm import ragged
from ledgerloom.llm.frames import hash_bucket, num_partitions_for
from ledgerloom.llm.search.mtree import Page, TopKSearch, bulk_load
from ledgerloom.storage import freeze

_PAGE_SCHEMA = (
    "tree long, page long, is_leaf boolean, links array<long>, vectors array<long>, "
    "radii array<double>, parent_distances array<double>"
)
_ENTRY_COLUMNS = Page._fields[1:]


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Null and non-finite components become null."""
    return transform(
        embedding,
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale)),
    )


def build_index(
    vectors_df: DataFrame, vectors_per_tree: int = 16_384, page_size: int = 256
) -> DataFrame:
    """Build and materialise an index, one page per row, from rows of `vec_id` and integer `vector`.

    Rows are hash-partitioned into trees by id, so duplicate vectors don't cause skew. Rows are dropped if
    the id, the vector or any component is null, or if the norm is large enough for scores to overflow 64
    bits. Duplicate ids keep their maximum vector. Shorter vectors are zero-padded.
    """

    def build_tree(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        pages = bulk_load(
            table["vec_id"].to_numpy(), _to_matrix(table["vector"]), page_size
        )
        entry_columns = {
            name: [getattr(page, name).ravel() for page in pages]
            for name in _ENTRY_COLUMNS
        }
        key_columns = {
            "tree": pa.repeat(key[0], len(pages)),
            "page": np.arange(len(pages)),
        }
        return pa.table(
            key_columns | {"is_leaf": [page.is_leaf for page in pages]} | entry_columns
        )

    num_trees = num_partitions_for(vectors_df.count(), vectors_per_tree)
    bucketed_df = _clean_vectors(vectors_df).withColumn(
        "tree", hash_bucket(num_trees, "vec_id")
    )
    return freeze(bucketed_df.groupBy("tree").applyInArrow(build_tree, _PAGE_SCHEMA))


def top_k(
    index_df: DataFrame, queries_df: DataFrame, k: int, queries_per_block: int = 16_384
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries have the same schema and filtering as the input of `build_index`. A query never matches its
    own id. Ties are broken by the smaller id; with fewer than `k` candidates, all are returned.
    Each task holds one tree and one block of queries in memory.
    """

    def search_tree(pages: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = [np.zeros(0, np.int64)] * 3
        if len(pages) and len(query_block):
            tree = _deserialize_pages(pages.sort_by("page"))
            query_matrix = _to_matrix(query_block["vector"], tree[0].vectors.shape[1])
            hits = TopKSearch(
                tree, query_block["vec_id"].to_numpy(), query_matrix, k
            ).run()
        return pa.table(list(hits), names=["query_id", "vec_id", "score"])

    num_trees = (index_df.agg(F.max("tree")).first()[0] or 0) + 1
    num_blocks = num_partitions_for(queries_df.count(), queries_per_block)
    replicated_queries_df = _clean_vectors(queries_df).select(
        "*",
        _explode_partition_ids(num_trees).alias("tree"),
        hash_bucket(num_blocks, "vec_id").alias("block"),
    )
    hits_df = (
        index_df.withColumn("block", _explode_partition_ids(num_blocks))
        .groupBy("tree", "block")
        .cogroup(replicated_queries_df.groupBy("tree", "block"))
        .applyInArrow(search_tree, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = typed_df.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Zero-pad or truncate vectors into a matrix. Components past a tree's width would be multiplied by zero."""
    lists = vectors.combine_chunks()
    lengths = ragged.list_lengths(lists)
    matrix = np.zeros((len(lists), max(lengths.max(), width or 1)), np.int64)
    matrix[ragged.row_indices(lengths), ragged.positions_in_row(lengths)] = (
        lists.flatten().to_numpy()
    )
    return matrix[:, :width]


def _deserialize_pages(pages: pa.Table) -> list[Page]:
    columns = (pages[name].to_numpy() for name in Page._fields)
    flat_pages = map(Page._make, zip(*columns, strict=True))
    return [
        page._replace(vectors=page.vectors.reshape(len(page.links), -1))
        for page in flat_pages
    ]
