"""Tests for secret scanning and redaction. All credentials, hosts and accounts here are fake."""

import random
import re
from hashlib import sha256

from tallywick.llm import queries
from tallywick.llm.secret_scan import redact_secrets, secret_scan
from tests.checking import assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_document_texts

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0TEST0KEY0"
FAKE_SECRET_KEY = "Made+Up/" * 5
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]+", 24),
}


def reference_secret_scan(rows):
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                HIGH_CONFIDENCE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[match.lastindex or 0]) >= min_length
        )
        counts = [
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        ]
        yield doc_id, *counts, sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()


def detect_secret_kinds(spark, texts, **options):
    findings_df = secret_scan(documents(spark, list(enumerate(texts))), **options)
    return [
        row.kind
        for row in findings_df.orderBy("doc_id").select("findings.kind").collect()
    ]


def test_high_confidence_findings_match_reference_patterns(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "toKen",
        "ſecret",
        "API_key",
        "=",
        ": ",
        '"',
        "abc",
        "😀",
        " ",
    ]
    fragments += ["\n", "user=", "0a" * 6, "AKIA", "Q7" * 4]
    fuzzed_rows = [(-i, "".join(rng.choices(fragments, k=200))) for i in range(1, 300)]
    rows = [
        *read_document_texts(sample_dir),
        *fuzzed_rows,
        *EDGE_CASE_ROWS,
        *[(None, FAKE_ACCESS_KEY_ID)] * 2,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.document_secrets(spark, str(tmp_path)).drop("spans"),
        reference_secret_scan(rows),
    )


def test_low_confidence_matches_require_complementary_match_in_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": ["access", "random"],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY_ID}\n[other]\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY_ID} {'long' * 12}": ["access"],
        f"{FAKE_SECRET_KEY} pwd=abc": [],
        "user=ann host=db.example": [],
        "user=ann pwd=abc host=db.example": ["account", "phrase", "host"],
        "token=abcdefgh for 192.0.2.1:5432": ["assign", "address"],
        "see https://example.org/page": [],
        "postgres://ann:abc@db.example/shop": ["url", "userinfo"],
    }
    assert detect_secret_kinds(spark, list(cases)) == list(cases.values())


def test_links_matches_within_max_distance_regardless_of_bucket_boundaries(spark):
    cases = [(offset, gap) for offset in range(12) for gap in (9, 10, 11)]
    texts = [f"{' ' * offset}user=ann{' ' * gap}pwd=abc" for offset, gap in cases]
    expected = [["account", "phrase"] if gap <= 10 else [] for _, gap in cases]
    assert detect_secret_kinds(spark, texts, reach=10) == expected


def test_redaction_preserves_non_secret_content(spark, no_docs):
    secret_text = f"token={'ab' * 13} é host=db.example, {FAKE_ACCESS_KEY_ID}."
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, secret_text),
            (20, secret_text),
            (None, f"{secret_text}\n" * 3000),
        ],
    )
    redacted_text = "[REDACTED] é host=db.example, [REDACTED]."
    expected = [
        *EDGE_CASE_ROWS,
        (20, redacted_text),
        (20, redacted_text),
        (None, f"{redacted_text}\n" * 3000),
    ]
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)
    assert_rows_equal(redact_secrets(no_docs), [])
