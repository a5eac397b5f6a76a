"""Schema conventions and shared helpers for operators on document tables.

A document table has an integer ``doc_id`` and a string ``text``, both nullable. Reports read only these
two columns. Filters pass all other columns through unchanged, regardless of name. Texts are never
truncated, and an empty table produces an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    transform,
    unhex,
)

from spotgrid.sources.tables import table_path

# Rows with the same key are duplicates of one document. The key also defines the document sort order.
DOCUMENT_KEY = ["id_key", "digest"]
# Matches a token delimited by ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a word in lowercased text, delimited by any non-alphanumeric ASCII character.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_DOC_ID = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns: the id, with nulls sorting last, and a 128-bit digest of the text."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id_key"),
        unhex(md5(coalesce("text", lit("")))).alias("digest"),
    ]


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for each array element."""
    return transform(array(value), lambda x: func(x))[0]
