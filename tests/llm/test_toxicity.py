"""Test toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import zlib

import pytest

from tallywick.llm import queries, toxicity
from tallywick.llm.lexicon import (
    PRIOR_WORDS,
    SEED_LEXICON,
    TextNormalizer,
    Lexicon,
    LexiconMatcher,
)
from tests.builders import make_df
from tests.checking import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, weight",
    [
        ("you idiot", 1.0),
        ("you 1D10T!", 1.0),
        ("you іdіοt", 1.0),
        ("you ｉｄ​ｉｏｔ", 1.0),
        ("idiots, idiotic", 0.75 + 1.0),
        ("$cum scum", 4.0),
        ("scumble unidiot", 0.0),
        ("an idiot-proof plan", 0.0),
        ("pond scum, scum", 2.0),
        ("shut\nup", 0.5),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_allowlist(text, weight):
    weights = {"idiot*": 1.0, "idiots": 0.75, "scum": 2.0, "shut up": 0.5}
    matcher = LexiconMatcher(Lexicon(weights, ("idiot proof", "pond scum")))
    assert matcher.density(text) == weight / (
        len(TextNormalizer().words(text)) + PRIOR_WORDS
    )


def test_scores_are_length_normalized_and_edge_cases_are_not_toxic(spark, no_docs):
    toxic_text = "You stupid idiot."
    long_doc = (21, f"{generate_text(1, 2000)} {toxic_text}")
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, toxic_text),
            (20, toxic_text),
            (None, toxic_text),
            long_doc,
        ],
    )
    filtered_df = toxicity.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), [*EDGE_CASE_ROWS, long_doc])
    assert_rows_equal(
        toxicity.score_toxicity(docs).filter("doc_id IN (1, 2)"), [(1, 0.0), (2, 0.0)]
    )
    assert_rows_equal(toxicity.score_toxicity(no_docs), [])


# About 5% of the sample documents labeled toxic contain no abusive words, which limits recall.
@pytest.mark.parametrize(
    "tables, recall", [("sample_dir", 0.8), ("large_sample_dir", 0.9)]
)
def test_held_out_precision_and_recall(spark, request, tables, recall):
    data_dir = request.getfixturevalue(tables)
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.document_toxicity(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    eval_rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted * labels[row.doc_id] for row in eval_rows)
    assert true_positives >= recall * sum(labels[row.doc_id] for row in eval_rows)
    assert true_positives >= 0.97 * sum(row.predicted for row in eval_rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 40)} {'zorgle' * (n % 4 == 0)}") for n in range(300)
    ]
    lexicons = []
    for flip_labels in False, True:
        data_dir = tmp_path / str(flip_labels)
        flipped_ids = {
            n for n, _ in rows if flip_labels and zlib.crc32(b"%d" % n) % 3 == 1
        }
        labels = [(n, int((n % 4 == 0) != (n in flipped_ids))) for n, _ in rows]
        documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
        make_df(spark, LABELS_SCHEMA, labels).write.parquet(
            str(data_dir / "labels.parquet")
        )
        lexicons.append(queries.trained_lexicon(spark, str(data_dir)))
    assert lexicons[0] == lexicons[1]
    high_weight_terms = {
        term for term, weight in lexicons[0].weights.items() if weight > 0.8
    }
    assert high_weight_terms - SEED_LEXICON.weights.keys() == {"zorgle"}


def test_toxic_near_duplicates_do_not_add_benign_terms_to_lexicon(spark):
    rows = [(n, generate_text(n, 100)) for n in range(100)]
    rows += [
        (n, f"{replace_random_words(generate_text(0.5, 300), n, 1)} idiot")
        for n in range(100, 140)
    ]
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n >= 100)) for n, _ in rows])
    assert (
        toxicity.learn_lexicon(documents(spark, rows), labels).weights
        == SEED_LEXICON.weights
    )


def test_falls_back_to_seed_lexicon_when_a_class_is_missing(spark, odd_docs):
    labels = make_df(
        spark, LABELS_SCHEMA, [(1, 1), (4, 0), (4, 0), (5, None), (None, 1)]
    )
    assert toxicity.learn_lexicon(odd_docs, labels) == SEED_LEXICON
    assert toxicity.learn_lexicon(odd_docs, labels.limit(0)) == SEED_LEXICON
