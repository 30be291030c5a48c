"""Conventions shared by all text operators: the word pattern and the document key.

- Null text is treated as empty. Text is never truncated, so a task needs memory proportional to
  the longest text it processes.
- A document is identified by its ``doc_id`` and its text, so rows with the same id but different
  text remain distinct. ``DOC_KEY_COLUMNS`` is this composite key and defines the document order:
  by id, with null ids last.
- Operators read only ``doc_id`` and ``text``. Those that return documents pass the other columns
  through in a struct to avoid column name collisions.
- Empty input returns an empty result with the usual schema.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["doc_key", "text_key"]
DOC_KEY_SCHEMA = "doc_key long, text_key int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full ``text`` of every row."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS``, ``doc_id`` and the full ``text`` of every row."""
    return select_texts(docs).select(*_key_columns(), "doc_id", "text")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and ``row``, a struct of all the original columns."""
    return docs.select(*_key_columns(), F.struct("*").alias("row"))


def from_keyed_rows(keyed_df: DataFrame, text: Column) -> DataFrame:
    """Convert the output of ``to_keyed_rows`` back to documents, replacing their ``text``."""
    return keyed_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _key_columns() -> list[Column]:
    surrogate_id = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2) + F.lit(1 << 62)
    return [
        F.coalesce(F.col("doc_id").cast("long"), surrogate_id).alias("doc_key"),
        F.hash(text_or_empty()).alias("text_key"),
    ]
