"""Tests for top-k vector search against a brute-force reference."""

from itertools import zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from ledgerloom.llm.definitions import load_sql_definition
from ledgerloom.llm.queries import nearest_embeddings
from ledgerloom.llm.search.mtree import TopKSearch, bulk_load
from ledgerloom.llm.search.top_k import build_index, quantise, top_k
from ledgerloom.sources.literals import create_dataframe
from tests.comparing import assert_same_table, query_export, rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(
                a * b for a, b in zip_longest(vectors[query_id], vector, fillvalue=0)
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(hits)


def generate_clustered_vectors(rng, count):
    return rng.integers(-1000, 1000, (20, 8))[
        rng.integers(0, 20, count)
    ] + rng.integers(-9, 9, (count, 8))


VECTOR_GENERATORS = {
    "clustered": lambda rng: generate_clustered_vectors(rng, 900),
    "full of ties": lambda rng: rng.integers(-1, 2, (900, 3)),
    "all equal": lambda rng: np.ones((900, 4), np.int64),
    "of very different lengths": lambda rng: rng.integers(-9, 9, (900, 5))
    << rng.integers(0, 20, (900, 1)),
    "beyond double precision": lambda rng: 2**30 + rng.integers(0, 3, (900, 3)),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_tree_search_matches_brute_force(shape):
    rng = np.random.default_rng(1)
    vectors = VECTOR_GENERATORS[shape](rng)
    ids = rng.permutation(len(vectors))
    actual = TopKSearch(
        bulk_load(ids, vectors, page_size=8), ids[:60], vectors[:60], k=5
    ).run()
    expected = brute_force_knn(
        dict(zip(ids.tolist(), vectors.tolist(), strict=True)), ids[:60].tolist(), 5
    )
    assert sorted(zip(*actual, strict=True)) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


def test_bounds_prune_most_dot_products_for_clustered_vectors():
    vectors = generate_clustered_vectors(np.random.default_rng(2), 8000)
    ids = np.arange(8000)
    search = TopKSearch(
        bulk_load(ids, vectors, page_size=32), ids[:200], vectors[:200], k=5
    )
    search.run()
    assert search.products_computed < 0.25 * 200 * 8000


def test_search_is_exact_across_multiple_trees_and_query_blocks(spark):
    vectors = dict(
        enumerate(
            generate_clustered_vectors(np.random.default_rng(3), 400).tolist()
            + [[7] * 8] * 200
        )
    )
    vectors_df = create_dataframe(spark, vectors.items(), VECTOR_SCHEMA).withColumns(
        {"tree": lit(1), "score": lit(1)}
    )
    index_df = build_index(vectors_df, vectors_per_tree=150, page_size=16)
    assert index_df.filter("is_leaf").agg(F.sum(size("links"))).first()[0] == len(
        vectors
    )
    result_df = top_k(
        index_df, vectors_df.filter("vec_id % 20 = 0"), k=4, queries_per_block=11
    )
    assert rows(result_df) == brute_force_knn(vectors, range(0, 600, 20), 4)


def test_invalid_vectors_are_excluded_and_short_vectors_are_padded(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
        [3e38, 1.0],
    ]
    input_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 1.0]),
        (3, [-1.0]),
        (None, [1.0]),
    ]
    df = create_dataframe(
        spark,
        [*input_rows, *enumerate(invalid_embeddings, 4)],
        "vec_id long, embedding array<float>",
    )
    df = df.withColumn("vector", quantise(col("embedding"), 256))
    valid_vectors = {0: [256, -1], 1: [128], 2: [], 3: [0, 256, 256]}
    assert rows(top_k(build_index(df, vectors_per_tree=3), df, k=5)) == brute_force_knn(
        valid_vectors, valid_vectors, 5
    )


def test_empty_index_or_queries_return_no_hits(spark):
    empty_df = create_dataframe(spark, [], VECTOR_SCHEMA)
    single_row_df = create_dataframe(spark, [(1, [1])], VECTOR_SCHEMA)
    assert top_k(build_index(empty_df), single_row_df, k=5).isEmpty()
    assert top_k(build_index(single_row_df), empty_df, k=5).isEmpty()


def test_sample_results_match_sql_definition(spark, data_dir):
    root = str(data_dir / "sf0.1")
    assert_same_table(
        nearest_embeddings(spark, root),
        query_export(root, load_sql_definition("nearest_embeddings")),
    )
