"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. All stages
except the last preserve the input columns, regardless of their names. Every stage handles empty
input, nulls in any column, texts of any length and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import queries
from tillcast.llm.columns import unused_name
from tillcast.llm.minhash_dedup import LshForestSettings, drop_near_duplicates
from tillcast.llm.mixing import mix_documents
from tillcast.llm.pii import pseudonymize
from tillcast.llm.runtime import stored
from tillcast.llm.toxicity import drop_toxic
from tillcast.sources.dataset import Dataset


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the dataset's labelled documents.

    Null texts are treated as empty strings.
    """
    return drop_toxic(
        docs, queries.get_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    Each group keeps a single row with the smallest id. Rows with no words or a null id are never
    grouped and are always retained.
    """
    return drop_near_duplicates(docs, LshForestSettings(threshold=0.8, shingle_words=5))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null texts remain null."""
    kinds_column = unused_name(docs, "kinds")
    return pseudonymize(
        docs, queries.get_pseudonym_key(spark), kinds_column=kinds_column
    ).drop(kinds_column)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, truncate or repeat documents so that each source reaches its target size.

    A document sampled twice produces two rows with the same id. Texts with no words are dropped,
    and null is treated as a separate source.
    """
    return mix_documents(docs, queries.MIX_SETTINGS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments that fill 2,048-token sequences.

    A null text yields only the EOS token. ``doc_position`` distinguishes rows that share an id.
    """
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each output in the shared directory."""
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
