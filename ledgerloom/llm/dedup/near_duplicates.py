"""Cluster and deduplicate near-duplicate documents.

1. Compute a MinHash signature for every text in one pass, and collapse exact duplicates into one vertex.
2. Compare vertices that share an LSH band by their b-bit signatures to form candidate clusters.
3. Fetch only the candidates' texts and verify their edges against the full shingle sets.

No LSH bucket is capped or skipped; see `tiles` for how large buckets are handled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from ledgerloom.llm import ragged
from ledgerloom.llm.chunks import map_documents, sanitized_text
from ledgerloom.llm.dedup.minhash import MinHash
from ledgerloom.llm.dedup.tiles import TiledComparison
from ledgerloom.llm.frames import (
    adaptive_broadcast_only,
    text_digest,
    eager_shuffle_cleanup,
    text_or_empty,
)
from ledgerloom.llm.id_sets import IdSet
from ledgerloom.operators.joins import lookup
from ledgerloom.storage import ScratchDir, freeze

# When sizing blocks, a text counts as one document per this many bytes, rounded up.
_BYTES_PER_WEIGHT = 4096
_SIGNATURES_PER_BATCH = 50_000


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 1024
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Near-duplicates are grouped transitively into connected components. `component_id` is the smallest
    `doc_id` in the component (nulls sort last), and rows with that id are marked `kept`. Words are split
    on ASCII whitespace, and only A to Z are lowercased. A text with no words never matches, not even
    another such text. `block_size` limits how many documents a task compares at once and does not
    affect the result.
    """
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch, eager_shuffle_cleanup(
        spark
    ), adaptive_broadcast_only(spark):
        signatures = scratch.freeze(_compute_signatures(documents, minhash))
        duplicate_groups = _find_duplicate_groups(
            documents, signatures, minhash, block_size, scratch
        )
        doc_id = col("doc_id")
        component_id = when(col("winner").isNull(), doc_id).otherwise(
            col("winner.doc_id")
        )
        return freeze(
            lookup(signatures, duplicate_groups, "digest", "left").select(
                doc_id,
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(doc_id).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 1024
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, preserving all columns.

    The row with the smallest id is kept, with ties broken arbitrarily. Rows with no words are always kept.
    Duplicates are filtered by id in a single scan. Texts are rehashed only when a dropped row and a kept
    row share an id, to tell them apart.
    """
    spark = documents.sparkSession
    with ScratchDir(spark) as scratch, eager_shuffle_cleanup(
        spark
    ), adaptive_broadcast_only(spark):
        signatures = scratch.freeze(_compute_signatures(documents, minhash))
        duplicate_groups = scratch.freeze(
            _find_duplicate_groups(documents, signatures, minhash, block_size, scratch)
        )
        duplicate_ids = scratch.freeze(
            _ids_with_duplicates(signatures, duplicate_groups)
        )
        unaffected_docs = IdSet.of(duplicate_ids).without(documents)
        ambiguous_ids = duplicate_ids.filter("keeps_a_row")
        if ambiguous_ids.isEmpty():
            return unaffected_docs
        return unaffected_docs.union(
            _drop_duplicate_rows(
                IdSet.of(ambiguous_ids).only(documents), freeze(duplicate_groups)
            )
        )


def _ids_with_duplicates(
    signatures: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return each `doc_id` that may have rows to drop, with `keeps_a_row` set if it also has a row to keep."""
    is_canonical = _row_identity(col("digest")) == col("winner")
    return (
        lookup(
            signatures.select("doc_id", "digest"), duplicate_groups, "digest", "left"
        )
        .groupBy("doc_id")
        .agg(
            count("*").alias("rows"),
            count_if(is_canonical).alias("winning"),
            count_if(~is_canonical).alias("losing"),
        )
        .filter("losing > 0 OR winning > 1")
        .select("doc_id", (col("losing") < col("rows")).alias("keeps_a_row"))
    )


def _drop_duplicate_rows(
    documents: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Keep the rows that have no duplicates, plus one canonical row per duplicate group."""
    keyed_docs = documents.select(
        struct("*").alias("row"),
        _text_digest(),
        _row_identity(_text_digest()).alias("identity"),
    )
    joined = lookup(keyed_docs, duplicate_groups, "digest", "left")
    canonical_rows = joined.filter(col("identity") == col("winner")).dropDuplicates(
        ["digest"]
    )
    return joined.filter("winner IS NULL").unionByName(canonical_rows).select("row.*")


def _text_digest() -> Column:
    return text_digest(text_or_empty()).alias("digest")


def _row_identity(digest: Column) -> Column:
    """Build a sortable row key whose minimum within a component identifies the row to keep."""
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.isNull().alias("lacks_id"), doc_id.alias("doc_id"), digest)


def _compute_signatures(documents: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch) -> list:
        sets = minhash.shingle_sets(chunk["text"])
        minhashes = minhash.minima(sets)
        band_keys = minhash.band_keys(minhashes)
        bands = ragged.to_list_array(
            band_keys.ravel(), np.full(len(band_keys), band_keys.shape[1])
        )
        return [
            chunk["doc_id"],
            chunk["digest"],
            list(map(len, sets)),
            minhash.signatures(minhashes),
            bands,
        ]

    schema_ddl = "doc_id long, digest binary, n_shingles long, signature binary, bands array<long>"
    return map_documents(documents, hash_chunk, schema_ddl, _text_digest())


def _find_duplicate_groups(
    documents: DataFrame,
    signatures: DataFrame,
    minhash: MinHash,
    block_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Map each `digest` in a multi-row component to the identity of its canonical row (`winner`)."""
    vertices = scratch.freeze(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(_row_identity(col("digest"))).alias("identity"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("signature", "bands")),
        )
        .withColumn("vertex", monotonically_increasing_id())
    )
    sketches = vertices.withColumn("weight", lit(1))
    payloads = sketches.select("vertex", "weight", "signature")
    signature_comparison = TiledComparison(
        payloads, minhash.may_be_alike, block_size, _SIGNATURES_PER_BATCH, scratch
    )
    candidate_clusters = signature_comparison.components(
        sketches.select(explode("bands").alias("group"), "vertex", "weight")
    )

    candidates = vertices.select("vertex", "identity", "signature").join(
        candidate_clusters, "vertex"
    )
    texts = scratch.freeze(_join_candidate_texts(scratch.freeze(candidates), documents))
    text_comparison = TiledComparison(
        texts.drop("label"), minhash.are_alike, block_size, block_size, scratch
    )
    components = text_comparison.components(
        texts.select(col("label").alias("group"), "vertex", "weight")
    )

    duplicates = (
        vertices.join(components, "vertex", "left")
        .filter("copies > 1 OR label IS NOT NULL")
        .select("digest", "identity", coalesce("label", "vertex").alias("label"))
    )
    canonical_keys = duplicates.groupBy("label").agg(F.min("identity").alias("winner"))
    return lookup(duplicates, canonical_keys, "label").select("digest", "winner")


def _join_candidate_texts(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each candidate vertex to the text of its representative row."""
    candidate_docs = IdSet.of(candidates.select("identity.doc_id")).only(
        documents.select("doc_id", "text")
    )
    texts = candidate_docs.select(
        _row_identity(_text_digest()).alias("identity"), sanitized_text()
    )
    joined = (
        texts.dropDuplicates(["identity"]).join(candidates, "identity").drop("identity")
    )
    return joined.withColumn("weight", ceil(octet_length("text") / _BYTES_PER_WEIGHT))
