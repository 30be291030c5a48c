"""License detection by Dice coefficient over word bigrams, using only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.execution import materialize
from tallywick.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts
from tallywick.llm.license_templates import LICENSE_TEMPLATES

MIN_DICE_PERCENT = 80
MAX_PARAGRAPHS = 4
# The templates are broadcast, so their size has to be bounded.
MAX_TEMPLATE_CHARACTERS = 1_000_000

Templates = Sequence[tuple[str, str]]


def detect_licenses(
    docs: DataFrame,
    templates: Templates = LICENSE_TEMPLATES,
    percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Detect the licenses in each document.

    Returns ``doc_id, license, dice, licenses, n_passages`` for every row: the best match (ties are
    broken by license name, ascending), all detected licenses and the number of matching passages.
    ``license`` and ``dice`` are null if nothing matches, as for null and empty texts. Duplicate
    rows and rows with a null id are preserved. Other columns are ignored, and empty input returns
    no rows.
    """
    matches_by_doc = (
        find_license_matches(docs, templates, percent)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            _best_match().alias("best"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.count("*").alias("n_passages"),
        )
    )
    docs_with_matches = select_keyed_texts(docs).join(
        matches_by_doc, DOC_KEY_COLUMNS, "left"
    )
    return docs_with_matches.select(
        "doc_id",
        "best.license",
        "best.dice",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.zeroifnull("n_passages").alias("n_passages"),
    )


def find_license_matches(
    docs: DataFrame,
    templates: Templates = LICENSE_TEMPLATES,
    percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Find the best template for each passage with a Dice coefficient of at least ``percent``.

    Returns ``DOC_KEY_COLUMNS`` and ``doc_id, first_line, last_line, license, dice``, with 0-based
    line numbers. A notice is only a small part of its document, so the passages are every line,
    every run of up to ``MAX_PARAGRAPHS`` paragraphs and the whole text. Matching ignores case,
    punctuation and the "licence"/"license" spelling difference.

    Two filters prune candidates without false negatives. A passage must contain a prefilter bigram
    of some template, and it is only joined to templates whose size allows it to reach ``percent``.
    """
    if not 0 < percent <= 100:
        raise ValueError("The Dice coefficient must be from 1 to 100 percent.")
    template_df = materialize(
        _build_template_table(docs.sparkSession, templates, percent)
    )
    prefilter_bigrams = _select_prefilter_bigrams(template_df)

    def passes_prefilter(bigrams: Column) -> Column:
        return F.exists(bigrams, lambda bigram: bigram.isin(prefilter_bigrams))

    # Explode a one-element array so that the filter and the join do not each recompute the bigrams.
    bigrams = F.explode(F.array(F.array_distinct(_bigrams(F.col("passage")))))
    passages = (
        _extract_passages(
            select_keyed_texts(docs).filter(passes_prefilter(_bigrams(F.col("text"))))
        )
        .withColumn("bigrams", bigrams)
        .filter(passes_prefilter(F.col("bigrams")))
        .withColumn("size", F.size("bigrams"))
    )

    allowed_sizes = template_df.select(
        "template", F.explode(F.sequence("least", "most")).alias("size")
    )
    candidates = passages.join(F.broadcast(allowed_sizes), "size").join(
        F.broadcast(template_df), "template"
    )
    overlap = F.size(F.array_intersect("bigrams", "wording"))
    scored = candidates.withColumn(
        "dice", 2 * overlap / (F.col("size") + F.size("wording"))
    )
    passage_key = [*DOC_KEY_COLUMNS, "doc_id", "first_line", "last_line"]
    return (
        scored.filter(F.col("dice") >= percent / 100)
        .groupBy(*passage_key)
        .agg(_best_match().alias("best"))
        .select(*passage_key, "best.license", "best.dice")
    )


def _bigrams(text: Column) -> Column:
    """Return the bigrams of the normalized words, including duplicates."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    words = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)

    def to_bigrams(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        left_words = F.slice(words, 1, count)
        right_words = F.slice(words, 2, count)
        return F.zip_with(
            left_words,
            right_words,
            lambda left, right: F.concat(left, F.lit(" "), right),
        )

    # Wrap the words in a one-element array so that the text is tokenized once, not once per use.
    return F.transform(F.array(words), to_bigrams)[0]


def _build_template_table(
    spark: SparkSession, templates: Templates, percent: int
) -> DataFrame:
    """Return each template's bigrams and the size bounds (``least``, ``most``) for a match."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may hold at most {MAX_TEMPLATE_CHARACTERS} characters."
        )
    entries = F.from_json(F.lit(json.dumps(templates)), "array<array<string>>")
    entries_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(entries).alias("template", "entry")
    )
    bigrams_df = entries_df.select(
        "template",
        F.col("entry")[0].alias("license"),
        F.array_distinct(_bigrams(F.col("entry")[1])).alias("wording"),
    )
    size = F.size("wording")
    return bigrams_df.filter(size > 0).withColumns(
        {
            "least": F.ceil(size * percent / (200 - percent)).cast("int"),
            "most": F.floor(size * (200 - percent) / percent).cast("int"),
        }
    )


def _select_prefilter_bigrams(template_df: DataFrame) -> list[str]:
    """Select bigrams such that every matching passage contains at least one of them.

    A match shares at least ``least`` bigrams with its template, so it must contain one of any
    ``size - least + 1`` of them. The longest are chosen as the least likely in ordinary text.
    """
    with_lengths = F.transform(
        "wording", lambda bigram: F.struct(F.length(bigram), bigram.alias("bigram"))
    )
    longest = F.slice(
        F.sort_array(with_lengths, asc=False), 1, F.size("wording") - F.col("least") + 1
    )
    return sorted(
        {row[0] for row in template_df.select(F.explode(longest["bigram"])).collect()}
    )


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Explode each text into one row per passage, with ``first_line, last_line, passage``."""
    lines = F.col("lines")
    content_indices = F.col("filled")
    paragraph_starts = F.col("firsts")
    paragraph_ends = F.col("lasts")

    def build_span(start: Column, end: Column) -> Column:
        text = F.array_join(F.slice(lines, start + 1, end - start + 1), " ")
        return F.struct(
            start.alias("first_line"), end.alias("last_line"), text.alias("passage")
        )

    def build_paragraph_spans(start: Column, index: Column) -> Column:
        return F.transform(
            F.slice(paragraph_ends, index + 1, MAX_PARAGRAPHS),
            lambda end: build_span(start, end),
        )

    nullable_indices = F.transform(
        lines, lambda line, index: F.when(line.rlike(r"[\p{L}\p{N}]"), index)
    )
    full_span = F.when(
        F.size(paragraph_starts) > MAX_PARAGRAPHS,
        build_span(F.array_min(paragraph_starts), F.array_max(paragraph_ends)),
    )
    paragraph_spans = F.array_append(
        F.flatten(F.transform(paragraph_starts, build_paragraph_spans)), full_span
    )
    spans = F.concat(
        F.transform(content_indices, lambda index: build_span(index, index)),
        F.filter(paragraph_spans, lambda span: span["first_line"] < span["last_line"]),
    )
    return (
        texts.withColumn("lines", F.split("text", "\n"))
        .withColumn("filled", F.array_compact(nullable_indices))
        .withColumn(
            "firsts",
            F.array_except(
                content_indices, F.transform(content_indices, lambda index: index + 1)
            ),
        )
        .withColumn(
            "lasts",
            F.array_except(
                content_indices, F.transform(content_indices, lambda index: index - 1)
            ),
        )
        .select(*DOC_KEY_COLUMNS, "doc_id", F.inline(spans))
    )


def _best_match() -> Column:
    return F.min(F.struct(-F.col("dice"), "license", "dice"))
