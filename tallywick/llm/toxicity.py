"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.execution import broadcast_if_small
from tallywick.llm.arrays import split_text_batches
from tallywick.llm.corpus import select_texts, text_or_empty
from tallywick.llm.fingerprints import shingle_sets
from tallywick.llm.lexicon import SEED_LEXICON, TextNormalizer, Lexicon, LexiconMatcher
from tallywick.llm.lineage import checkpoint_and_release_shuffles
from tallywick.operators.shaping import sum_by

TOXICITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 50_000
MAX_LEARNED_TERMS = 20_000

_SHORTEST_STEM, _LONGEST_STEM = 4, 10
_MIN_PRECISION = 0.6
# Priors: the expected number of abusive terms, and the fraction of their uses that is toxic.
_EXPECTED_TERMS, _EXPECTED_PRECISION = 100, 0.9
# A stem is redundant if one longer term accounts for this fraction of its uses in toxic texts.
_STEM_COVERAGE_THRESHOLD = 0.8
_STEPS_PER_DOUBLING = 4


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, based only on its full text.

    The score increases with the match weight per word and reaches ``TOXICITY_THRESHOLD`` at the
    lexicon's ``toxic_density``. Null and empty texts score 0. Duplicate rows and rows with a null
    id are preserved. Other columns are ignored, and empty input returns no rows.
    """
    return select_texts(docs).select("doc_id", _toxicity_score(lexicon).alias("score"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Return the rows that score below ``TOXICITY_THRESHOLD``, preserving all columns."""
    return docs.filter(_toxicity_score(lexicon) < TOXICITY_THRESHOLD)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = SEED_LEXICON,
    training_rows: int = MAX_TRAINING_ROWS,
) -> Lexicon:
    """Extend ``seed`` with words and stems that predict toxicity, and tune its density threshold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are dropped, and duplicate labels
    resolve to their maximum. At most ``training_rows`` labels are sampled by hash. If no term is
    predictive, for example when one class is missing, ``seed`` is returned unchanged.

    Near-duplicates are reduced to one example first. Otherwise, a toxic document with many copies
    would make all of its ordinary words look abusive.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    labelled = (
        select_texts(docs)
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .select("toxic", "text")
    )
    fingerprinted = labelled.mapInArrow(
        _add_min_shingle, "toxic int, text string, family long"
    )
    examples = checkpoint_and_release_shuffles(
        fingerprinted.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    )
    learned_weights = _select_predictive_terms(examples)
    if not learned_weights:
        return seed
    lexicon = replace(seed, weights={**seed.weights, **learned_weights})
    return replace(lexicon, toxic_density=_tune_density_threshold(examples, lexicon))


def _match_density(lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.density(text.as_py()) for text in texts], pa.float64()
            )

    return density(text_or_empty())


def _toxicity_score(lexicon: Lexicon) -> Column:
    odds = (
        _match_density(lexicon)
        / lexicon.toxic_density
        * (TOXICITY_THRESHOLD / (1 - TOXICITY_THRESHOLD))
    )
    return 1 - 1 / (1 + odds)


def _add_min_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the minimum shingle hash of each text with words. Near-duplicates usually share it."""
    for batch in split_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], 5)
        has_words = offsets[:-1] < offsets[1:]
        min_shingles = shingles[offsets[:-1][has_words]].view("int64")
        yield batch.filter(has_words).append_column("family", pa.array(min_shingles))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word's document frequency in all texts (``uses``) and toxic texts (``hits``)."""
    normalizer = TextNormalizer()
    for batch in batches:
        doc_counts, toxic_counts = Counter(), Counter()
        for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
            words = set(normalizer.words(text.as_py()))
            doc_counts.update(words)
            toxic_counts.update(words if toxic else ())
        yield pa.record_batch(
            {
                "word": pa.array(doc_counts.keys(), pa.string()),
                "uses": pa.array(doc_counts.values(), pa.int64()),
                "hits": pa.array(
                    (toxic_counts[word] for word in doc_counts), pa.int64()
                ),
            }
        )


def _select_predictive_terms(examples: DataFrame) -> dict[str, float]:
    """Return the terms more likely abusive than not, weighted by that probability and precision.

    A neutral term is assumed to occur in toxic texts at the base rate across all terms. The
    evidence required grows with the number of terms, which excludes rare words that appear in
    toxic texts by chance.
    """
    word = F.col("word")
    doc_count = F.col("uses")
    toxic_count = F.col("hits")
    stems = [
        F.when(
            F.length(word) >= length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    ]
    word_counts = examples.mapInArrow(_count_words, "word string, uses long, hits long")
    terms = sum_by(word_counts, ["word"], ["uses", "hits"]).withColumn(
        "term", F.explode(F.array_compact(F.array(word, *stems)))
    )
    term_counts = checkpoint_and_release_shuffles(
        sum_by(terms, ["term"], ["uses", "hits"])
    )
    n_terms, base_rate = term_counts.agg(
        F.count("*"), F.sum(toxic_count) / F.sum(doc_count)
    ).first()
    if base_rate in (None, 0, 1):
        return {}
    log_odds = (
        toxic_count * math.log(_EXPECTED_PRECISION / base_rate)
        + (doc_count - toxic_count)
        * math.log((1 - _EXPECTED_PRECISION) / (1 - base_rate))
        - math.log(max(n_terms / _EXPECTED_TERMS, 100))
    )
    weight = (toxic_count / (doc_count + 1)) ** 2 / (1 + F.exp(-log_odds))
    predictive_terms = term_counts.filter(
        (log_odds > 0) & (toxic_count >= _MIN_PRECISION * doc_count)
    )
    top_terms = predictive_terms.orderBy(log_odds.desc(), "term").limit(
        MAX_LEARNED_TERMS
    )
    return _drop_redundant_terms(top_terms.select("term", "hits", weight).collect())


def _drop_redundant_terms(terms: list[tuple[str, int, float]]) -> dict[str, float]:
    """Drop stems dominated by one longer term, then terms with a stem of equal or higher weight."""

    def get_stems(term: str) -> set[str]:
        return {f"{term[:length]}*" for length in range(_LONGEST_STEM + 1)} - {term}

    toxic_counts = {term: toxic_count for term, toxic_count, _ in terms}
    weights = {term: weight for term, _, weight in terms}
    for term, toxic_count, _ in terms:
        for stem in get_stems(term) & weights.keys():
            if toxic_count >= _STEM_COVERAGE_THRESHOLD * toxic_counts[stem]:
                del weights[stem]
    return {
        term: weight
        for term, weight in weights.items()
        if all(weights.get(stem, 0) < weight for stem in get_stems(term))
    }


def _tune_density_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold that minimizes errors, plus one per step from the seed value."""
    step = F.floor(
        _STEPS_PER_DOUBLING * F.log2(_match_density(lexicon) / lexicon.toxic_density)
    )
    bucketed = examples.select(step.alias("step"), "toxic")
    histogram = bucketed.groupBy("step", "toxic").count().collect()
    matched = [row for row in histogram if row["step"] is not None]

    def count_errors(cutoff: int) -> int:
        return sum(
            count for step, toxic, count in matched if (step >= cutoff) != (toxic > 0)
        )

    cutoffs = range(-8 * _STEPS_PER_DOUBLING, 8 * _STEPS_PER_DOUBLING)
    best_cutoff = min(
        cutoffs,
        key=lambda cutoff: (count_errors(cutoff) + abs(cutoff), count_errors(cutoff)),
    )
    return lexicon.toxic_density * 2 ** (best_cutoff / _STEPS_PER_DOUBLING)
