"""Queries that run each operator with its production settings on the tables in a data directory.

The results are flat and compact: texts, spans and ids are reduced to counts and digests, so that
two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.llm import byte_bpe, packing, toxicity, vector_search
from tallywick.llm.corpus import DOC_KEY_COLUMNS
from tallywick.llm.exact_dedup import find_exact_duplicates
from tallywick.llm.lexicon import Lexicon
from tallywick.llm.licenses import detect_licenses
from tallywick.llm.line_dedup import find_duplicate_lines
from tallywick.llm.lineage import checkpoint_and_release_shuffles
from tallywick.llm.near_dedup import find_near_duplicates
from tallywick.llm.secret_scan import secret_scan
from tallywick.llm.substring_dedup import remove_repeated_substrings

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, its Dice coefficient, and all licences found."""
    detections = detect_licenses(read_table(spark, data_dir, "documents"))
    return detections.withColumn("licenses", F.array_join("licenses", ","))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, marking the smallest id as kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        *DOC_KEY_COLUMNS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = checkpoint_and_release_shuffles(
        vector_search.quantize(read_table(spark, data_dir, "embeddings"))
    )
    return vector_search.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, and the spans of all findings."""

    def count_findings(kind: str) -> Column:
        matching_findings = F.filter(
            "findings", lambda finding: finding["kind"] == kind
        )
        return F.size(matching_findings).cast("long").alias(f"n_{kind}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    strong_findings = F.filter("findings", lambda finding: ~finding["weak"])
    return secret_scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(format_spans(strong_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    vocabulary_path = resolve_vocabulary_path(WORD_VOCABULARY_FILE, tokenizer_dir)
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary_path
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(
        resolve_vocabulary_path(BYTE_VOCABULARY_FILE, tokenizer_dir)
    )
    ids = F.col("ids")
    return byte_bpe.encode_documents(
        read_table(spark, data_dir, "documents"), ranks
    ).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_token_ids(spark, ids, ranks), 256).alias(
            "decoded_sha256"
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, returning each document's text and removed lines."""
    return find_duplicate_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, returning per-document counts and a digest of the rest."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, trained_lexicon(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def trained_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a lexicon on the labelled documents in ``data_dir``, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
