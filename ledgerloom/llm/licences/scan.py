"""Scan documents for licence texts and notices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_prepend,
    array_sort,
    col,
    collect_set,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from ledgerloom.llm.frames import broadcast_if_small, text_digest, text_or_empty
from ledgerloom.llm.licences.canonical import (
    join_normalized_lines,
    canonical_digest,
    normalize_licence_text,
)
from ledgerloom.llm.licences.catalogue import FAMILIES
from ledgerloom.operators.joins import lookup


def scan_licences(documents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Hash-join each document's full text and individual lines to a catalogue of licence digests.

    Returns one row per document with `doc_id`, `is_licence_text` (whether the full text matches), the
    sorted `licences` found, and their `strictest` family (null if none). A full-text match reports only
    that licence and ignores any notices it quotes. Null and empty texts have no licence. Rows are
    deduplicated by text and `doc_id`, with null ids treated as equal. The text is never shuffled.
    """
    lines = col("lines")
    segments = documents.select(
        "doc_id",
        text_digest(text_or_empty()).alias("text_key"),
        normalize_licence_text(text_or_empty()).alias("lines"),
    ).select(
        "doc_id",
        "text_key",
        posexplode(array_prepend(split(lines, "\n"), join_normalized_lines(lines))),
    )
    segment_digests = segments.select(
        "doc_id",
        "text_key",
        (col("pos") == 0).alias("is_whole"),
        when(col("col") != "", canonical_digest(col("col"))).alias("digest"),
    )
    entry = struct(
        array_position(lit(list(FAMILIES)), col("family")).alias("rank"),
        "family",
        "licence",
    )
    licence_lookup = broadcast_if_small(
        catalogue.select("digest", entry.alias("entry"))
    )
    matches = (
        lookup(segment_digests, licence_lookup, "digest", "left")
        .groupBy("doc_id", "text_key")
        .agg(
            collect_set(when(col("is_whole"), col("entry"))).alias("whole"),
            collect_set("entry").alias("all"),
        )
    )
    is_licence_text = size("whole") > 0
    matched_entries = when(is_licence_text, col("whole")).otherwise(col("all"))
    return matches.select(
        "doc_id",
        is_licence_text.alias("is_licence_text"),
        array_sort(matched_entries["licence"]).alias("licences"),
        array_max(matched_entries)["family"].alias("strictest"),
    )
