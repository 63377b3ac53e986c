"""Queries that run each corpus operator with production settings on a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from tillcast.llm.embedding_dedup import SearchSettings, find_near_duplicate_vectors
from tillcast.llm.minhash_dedup import LshForestSettings, find_near_duplicate_groups
from tillcast.llm.mixing import MixSettings, plan_mix
from tillcast.llm.packing import pack_documents
from tillcast.llm.pii import pseudonymize
from tillcast.llm.quality import evaluate_quality
from tillcast.llm.substring_dedup import remove_repeated_passages
from tillcast.llm.token_files import read_token_files, write_token_files
from tillcast.llm.tokenizing import get_tokenizer_path
from tillcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tillcast.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillcast.sources.dataset import Dataset
from tillcast.sources.workspace import Workspace

TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
MIX_SETTINGS = MixSettings(weights=(3, 1, 2), budget=1.5, max_epochs=2)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

PSEUDONYM_KEY_SETTING = "spark.tillcast.pseudonym.secret"
# Anyone can reverse pseudonyms generated with this key. Use it only with sample data.
DEMO_KEY = "tillcast-demonstration"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the Spark config, defaulting to the public demo key."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)


def is_held_out() -> Column:
    """Flag the 25% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def get_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the holdout set."""
    dataset = Dataset(spark, data_dir)
    return train_toxicity_model(
        dataset.table("documents"), dataset.table("labels").filter(~is_held_out())
    )


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into 2,048-token sequences and checksum each chunk's token ids."""
    chunks = pack_documents(
        documents, get_tokenizer_path(TOKENIZER), end_id=1, sequence_length=2048
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_position",
        "ids",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.93 and keep one per group."""
    embeddings = Dataset(spark, data_dir).table("embeddings")
    return find_near_duplicate_vectors(embeddings, SearchSettings(threshold=0.93))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with five-word shingle Jaccard similarity >= 0.85 and keep one per group."""
    documents = Dataset(spark, data_dir).table("documents")
    return find_near_duplicate_groups(documents, LshForestSettings(threshold=0.85))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, falling back to the model when no rule matches."""
    return classify_urls(Dataset(spark, data_dir).table("pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    documents = Dataset(spark, data_dir).table("documents")
    return score_toxicity(documents, get_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and checksum each one."""
    output_dir = Workspace(spark, "token-files").path("corpus")
    documents = Dataset(spark, data_dir).table("documents")
    write_token_files(documents, output_dir, get_tokenizer_path(TOKENIZER), end_id=2)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics and whether it passes all quality rules."""
    # Drop rejected_by, which is nondeterministic because rule order depends on measured timings.
    return evaluate_quality(Dataset(spark, data_dir).table("documents")).drop(
        "rejected_by"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with the count and types of replaced PII values."""
    documents = pseudonymize(
        Dataset(spark, data_dir).table("documents"), get_pseudonym_key(spark)
    )
    return documents.select(
        "doc_id",
        "text",
        size("pii_kinds").cast("long").alias("n_replaced"),
        array_join("pii_kinds", ",").alias("kinds"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_with_checksums(Dataset(spark, data_dir).table("documents")).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix of 150% of the corpus."""
    return plan_mix(
        Dataset(spark, data_dir).table("documents"), MIX_SETTINGS
    ).documents.drop("content")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte passages; return per-document counts and a hash of the kept bytes."""
    documents = Dataset(spark, data_dir).table("documents")
    return remove_repeated_passages(documents, min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
