"""Jobs that run each operator on a directory of corpus tables. Each job is a function of `(spark, root)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    log,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from ledgerloom.llm.backoff import score_leaving_one_out
from ledgerloom.llm.bpe.coding import round_trip
from ledgerloom.llm.bpe.tokenizer import BpeTokenizer
from ledgerloom.llm.classifier.crf import ChainCrf
from ledgerloom.llm.classifier.quality import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    quality_score,
)
from ledgerloom.llm.dedup.minhash import MinHash
from ledgerloom.llm.dedup.near_duplicates import find_near_duplicates
from ledgerloom.llm.frames import text_or_empty
from ledgerloom.llm.id_sets import IdSet
from ledgerloom.llm.licences.catalogue import standard_catalogue
from ledgerloom.llm.licences.scan import scan_licences
from ledgerloom.llm.packing.sequences import split_into_pieces, pack_pieces
from ledgerloom.llm.quality_rules import (
    QualityRules,
    fit_log_ratios_within,
    evaluate_quality_rules,
)
from ledgerloom.llm.search.top_k import build_index, quantise, top_k
from ledgerloom.llm.sharding import assign_shards, propagate_group_min
from ledgerloom.llm.url_filter import UrlRule, classify_urls
from ledgerloom.storage import freeze

SEQUENCE_TOKENS = 2048

URL_RULES = (
    UrlRule("net", "/", allow=False),
    UrlRule("example.net", "/en/", allow=True),
    UrlRule("example.com", "/de/", allow=False),
    UrlRule("org", "/fr/", allow=True),
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_digests(
    spark: SparkSession, root: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text, for comparing runs."""
    tokenizer = BpeTokenizer.load("word_bpe_49k.json", tokenizer_dir)
    return round_trip(read_table(spark, root, "documents"), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Detect common licences in each document, by full-text match or by notice."""
    return scan_licences(
        read_table(spark, root, "documents"), standard_catalogue(spark)
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product, in 8-bit fixed point."""
    embeddings = read_table(spark, root, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return top_k(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5)


def train_classifier(documents: DataFrame, root: str) -> ChainCrf:
    """Fit the quality model, excluding the labels held out for evaluation."""
    return fit_quality_model(
        documents,
        read_table(documents.sparkSession, root, "labels").filter(~_is_held_out()),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each document's quality with the line classifier and flag whether its label was held out."""
    documents = read_table(spark, root, "documents")
    score = quality_score(train_classifier(documents, root))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Assign documents to 16 shards of equal byte size, partitioned by language, source and length."""
    text = text_or_empty()
    metadata = read_table(spark, root, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    points = freeze(
        propagate_group_min(freeze(metadata), "text_hash", ["lang", "source"])
    )
    dimensions = [col("lang"), col("source"), log("size")]
    return assign_shards(
        points, dimensions, col("size"), col("text_hash"), shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Classify each page as allowed or blocked, using `URL_RULES` and a model trained on them."""
    return classify_urls(read_table(spark, root, "pages"), URL_RULES)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    tokenizer = BpeTokenizer.load("byte_bpe_50k.json", tokenizer_dir)
    pieces = split_into_pieces(documents, tokenizer, SEQUENCE_TOKENS, end_id=0)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_table(spark, root, "documents"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using MinHash over two-word shingles."""
    return find_near_duplicates(
        read_table(spark, root, "documents"), MinHash(shingle_words=2)
    )


def backoff_scores(spark: SparkSession, root: str) -> DataFrame:
    """Compute each document's leave-one-out score under a trigram backoff model of the corpus."""
    return score_leaving_one_out(read_table(spark, root, "documents"))


def train_rules(documents: DataFrame, root: str) -> QualityRules:
    """Fit the quality rules, using the documents labelled good as the trusted set."""
    good_ids = IdSet.of(
        read_table(documents.sparkSession, root, "labels").filter(
            "quality = 1 AND doc_id IS NOT NULL"
        )
    )
    flagged = good_ids.mark(documents.select("doc_id", "text"), "is_good")
    return QualityRules(fit_log_ratios_within(flagged, col("is_good")))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's counts and likelihood ratio, and whether it passes the quality rules."""
    documents = read_table(spark, root, "documents")
    return evaluate_quality_rules(documents, train_rules(documents, root))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
