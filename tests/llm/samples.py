"""Small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "doc_key text_key row digest kept score node root bands line lines first_lines remainder "
    "findings size block anchor lone turns toxic passage license"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}é" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n "),
    (4, generate_text(4, 60)),
    (4, generate_text(4, 60)),
    (5, generate_text(5, 60)),
    (5, generate_text(6, 60)),
    (None, generate_text(5, 60)),
    (None, generate_text(7, 60)),
    (None, None),
    (-(2**63), "Two  WORDS"),
    (2**63 - 1, "two words"),
    (8, "É é İ 😀\x00   ΟΔΟΣ J̌ don't <|endoftext|>"),
    (9, "\n".join(generate_text(seed, 400) for seed in range(100, 200))),
    (10, "x" * 20_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, adding metadata and conflicting columns."""
    metadata_columns = {"lang": F.lit(None).cast("string"), "source": F.lit("test")}
    return (
        make_df(spark, "doc_id long, text string", rows)
        .withColumns({**metadata_columns, "n_chars": F.length("text").cast("long")})
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def read_document_texts(data_dir: str) -> list[tuple]:
    return read_table_rows(data_dir, "documents", "doc_id", "text")


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in "documents", "embeddings":
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql).fetchall()
