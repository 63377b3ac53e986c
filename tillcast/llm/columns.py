"""Document column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, when

from tillcast.frames import require_columns

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def readable_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitised ``text`` to avoid conflicts with other columns."""
    require_columns(documents, ["doc_id", "text"], "the documents")
    return documents.select(col("doc_id").cast("long"), readable_text().alias("text"))


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars``, if present, for rows whose text changed."""
    updates = {"text": text}
    if "n_chars" in documents.columns:
        length = F.length(text).cast(documents.schema["n_chars"].dataType)
        is_unchanged = text.eqNullSafe(col("text"))
        updates["n_chars"] = when(is_unchanged, col("n_chars")).otherwise(length)
    return documents.withColumns(updates)


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
