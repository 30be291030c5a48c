"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written to Parquet and read back by the next stage, so losing an executor recomputes at
most one stage. Every stage handles nulls, duplicate rows and empty input as documented by its
operator. All but the last preserve the input columns, recomputing ``n_chars`` if they edit text.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.llm import queries
from tallywick.llm.line_dedup import remove_duplicate_lines
from tallywick.llm.near_dedup import drop_near_duplicates
from tallywick.llm.packing import pack_documents
from tallywick.llm.secret_scan import redact_secrets
from tallywick.llm.toxicity import drop_toxic
from tallywick.session import build_session
from tallywick.sources.folders import output_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, queries.trained_lexicon(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents made up only of such lines."""
    return _recompute_n_chars(remove_duplicate_lines(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return pack_documents(
        docs, queries.resolve_vocabulary_path(queries.WORD_VOCABULARY_FILE)
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a new subdirectory of ``out_dir`` named after the stage. ``out_dir``
    defaults to a new directory under ``spark.checkpoint.dir``.
    """
    folder = output_folder(spark, out_dir, "corpus_pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(folder.path_of(name))
        docs = spark.read.parquet(folder.path_of(name))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents and labels")
    parser.add_argument(
        "out_dir", help="the folder that gets one new folder for each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
