"""Tests for license detection against a brute-force comparison of all passages and templates."""

import re
import textwrap
from itertools import groupby, pairwise

import pytest

from tallywick.llm import queries
from tallywick.llm.license_templates import LICENSE_CLAUSES, LICENSE_TEMPLATES
from tallywick.llm.licenses import MAX_PARAGRAPHS, find_license_matches, detect_licenses
from tests.checking import assert_rows_equal, assert_scalable
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_document_texts,
)


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def reference_license_matches(rows, percent=80):
    templates = [(name, bigrams(text)) for name, text in LICENSE_TEMPLATES]
    for doc_id, text in rows:
        lines = text.split("\n")
        content_indices = [
            index for index, line in enumerate(lines) if re.search(r"[^\W_]", line)
        ]
        runs = groupby(enumerate(content_indices), lambda pair: pair[1] - pair[0])
        paragraphs = [[line for _, line in run] for _, run in runs]
        spans = {(line, line) for line in content_indices} | {
            *zip(content_indices[:1], content_indices[-1:])
        }
        for index, paragraph in enumerate(paragraphs):
            spans |= {
                (paragraph[0], last[-1])
                for last in paragraphs[index : index + MAX_PARAGRAPHS]
            }
        for first, last in spans:
            span_bigrams = bigrams(" ".join(lines[first : last + 1]))
            neg_dice, name = min(
                (-2 * len(span_bigrams & t) / (len(span_bigrams) + len(t)), n)
                for n, t in templates
            )
            if -neg_dice >= percent / 100:
                yield doc_id, first, last, name, -neg_dice


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_pruning_preserves_all_matches(spark, percent):
    rows = []
    for index, (_, text) in enumerate(
        LICENSE_TEMPLATES[:13] * 4 + LICENSE_TEMPLATES[13::3]
    ):
        notice = textwrap.fill(
            replace_random_words(" ".join(text.split()), index, index % 5), 70
        )
        notice = notice.replace("\n", "\n\n") if index % 7 == 0 else notice
        rows.append(
            (
                index,
                "\n\n".join([generate_text(index, 9), textwrap.indent(notice, "# ")]),
            )
        )
    rows.append((-1, LICENSE_CLAUSES["BSD-3-Clause"].replace("\n", "\n\n")))
    matches_df = find_license_matches(documents(spark, rows), percent=percent).drop(
        "doc_key", "text_key"
    )
    assert_rows_equal(matches_df, reference_license_matches(rows, percent))


def test_sample_matches_reference_without_python_udfs(spark, sample_dir):
    result = queries.document_licenses(spark, sample_dir)
    assert_scalable(result)
    rows = read_document_texts(sample_dir)
    licenses_by_doc = {doc_id: set() for doc_id, _ in rows}
    for doc_id, _, _, name, _ in reference_license_matches(rows):
        licenses_by_doc[doc_id].add(name)
    assert any(licenses_by_doc.values())
    expected = [
        (doc_id, ",".join(sorted(names))) for doc_id, names in licenses_by_doc.items()
    ]
    assert_rows_equal(result.select("doc_id", "licenses"), expected)


def test_handles_edge_cases_and_tied_scores(spark, no_docs):
    dual_license_text = "Released under the MIT LICENCE!\nLicensed under CC BY 4.0"
    licensed_rows = [
        (20, dual_license_text),
        (20, dual_license_text),
        (None, dual_license_text),
    ]
    expected = [(doc_id, None, None, [], 0) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [
        (doc_id, "CC-BY-4.0", 1.0, ["CC-BY-4.0", "MIT"], 2)
        for doc_id, _ in licensed_rows
    ]
    assert_rows_equal(
        detect_licenses(documents(spark, EDGE_CASE_ROWS + licensed_rows)), expected
    )
    assert_rows_equal(detect_licenses(no_docs), [])


def test_rejects_templates_too_large_to_broadcast(no_docs):
    with pytest.raises(ValueError, match="at most"):
        detect_licenses(no_docs, [("huge", "word " * 300_000)])
