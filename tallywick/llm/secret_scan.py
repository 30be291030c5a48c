"""Detect and redact credentials, including multi-part credentials.

Strong matches are always reported. Weak matches, such as a user name, a short password, forty
random characters or a host, are inconclusive on their own. They are reported only when a
complementary match is nearby in the same scope: a secret paired with an identifier or an endpoint.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywick.llm.arrays import split_text_batches
from tallywick.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    to_keyed_rows,
    from_keyed_rows,
)
from tallywick.llm.lineage import checkpoint_and_release_shuffles

MAX_LINK_DISTANCE = 200
REDACTION_MASK = "[REDACTED]"


class DetectionRule(NamedTuple):
    """A regex rule for one type of credential part.

    ``least`` is the minimum length of the last capture group, or of the whole match if it has none.
    """

    name: str
    role: str
    weak: bool
    pattern: str
    least: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
DETECTION_RULES = (
    DetectionRule(
        "assign",
        "secret",
        False,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}",
        6,
    ),
    DetectionRule("access", "identifier", False, r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", "secret", False, r"[0-9a-f]{24,}"),
    DetectionRule(
        "account",
        "identifier",
        True,
        rf"(?i:user(?:_?name)?|login|(?:client|key|app|account)_?s?id){_ASSIGNMENT_PATTERN}",
    ),
    DetectionRule("session", "identifier", True, r"\bASIA[A-Z0-9]{16}\b"),
    DetectionRule(
        "phrase",
        "secret",
        True,
        rf"(?i:pass(?:word|wd|phrase)?|pwd|secret|_key){_ASSIGNMENT_PATTERN}",
        3,
    ),
    DetectionRule("random", "secret", True, r"[A-Za-z0-9+/]{40,}={0,2}"),
    DetectionRule("userinfo", "secret", True, r"://[\w.%+-]+:[^\s@/]+@"),
    DetectionRule("url", "endpoint", True, r"\b[a-z][a-z0-9+]{1,15}://[^\s/\"'<>]+"),
    DetectionRule(
        "host",
        "endpoint",
        True,
        rf"(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}",
    ),
    DetectionRule(
        "address", "endpoint", True, r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5}\b"
    ),
)

# A blank line or a [section] header starts a new scope.
_SCOPE_BREAK_PATTERN = re.compile(r"\n[ \t\r]*(?:\[[^\]\n]*\][ \t\r]*)?(?=\n)")
_MATCH_SCHEMA = pa.schema(
    {
        "doc_key": pa.int64(),
        "text_key": pa.int32(),
        "start": pa.int64(),
        "order": pa.int32(),
        "end": pa.int64(),
        "kind": pa.string(),
        "role": pa.string(),
        "weak": pa.bool_(),
        "scope": pa.int32(),
    }
)
_FINDING_COLUMNS = ["start", "order", "end", "kind", "role", "weak"]


def secret_scan(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Scan documents for credentials and return ``doc_id`` and ``findings`` for every row.

    Findings are structs of ``start, order, end, kind, role, weak``, sorted by start offset and then
    in ``DETECTION_RULES`` order. Offsets are in code points, and the end is exclusive. Matches are
    linked when they are at most ``reach`` characters apart. Null and empty texts have no findings.
    Duplicate rows and rows with a null id each produce an output row. Other columns are ignored,
    and empty input returns no rows.
    """
    docs_with_findings = select_keyed_texts(docs).join(
        _collect_findings(docs, reach), DOC_KEY_COLUMNS, "left"
    )
    return docs_with_findings.select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, mask: str = REDACTION_MASK
) -> DataFrame:
    """Replace detected identifiers and secrets with ``mask``, preserving all rows and columns.

    Overlapping or adjacent findings are merged into one mask. Endpoints are not redacted, and null
    texts stay null.
    """

    @F.udf("string", useArrow=True)
    def redact_text(text: str | None, starts: list[int], ends: list[int]) -> str | None:
        return None if text is None else _mask_spans(text, starts, ends, mask)

    spans = F.filter("findings", lambda finding: finding["role"] != "endpoint")
    text_to_redact = F.when(F.col("findings").isNotNull(), F.col("row.text"))
    text = F.coalesce(
        redact_text(text_to_redact, spans["start"], spans["end"]), "row.text"
    )
    return from_keyed_rows(
        to_keyed_rows(docs).join(
            _collect_findings(docs, reach), DOC_KEY_COLUMNS, "left"
        ),
        text,
    )


def _collect_findings(docs: DataFrame, reach: int) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and ``findings`` for documents with at least one finding."""
    matches = checkpoint_and_release_shuffles(
        select_keyed_texts(docs)
        .mapInArrow(_extract_matches, from_arrow_schema(_MATCH_SCHEMA))
        .distinct()
    )
    confirmed_matches = matches.where("NOT weak").unionByName(
        _confirm_weak_matches(matches, reach)
    )
    findings = F.sort_array(F.collect_set(F.struct(*_FINDING_COLUMNS)))
    return confirmed_matches.groupBy(*DOC_KEY_COLUMNS).agg(findings.alias("findings"))


def _confirm_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return the weak matches that have a complementary match within ``reach`` characters.

    This is a binned interval join. Each scope is split into bins about ``reach`` characters wide,
    and the bin (``cell``) is part of the join key, so a document with many matches is spread across
    partitions and yields few candidate pairs.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bounds = (F.col("start") - margin, F.col("end") + margin)
        bins = F.sequence(*(F.floor(bound / (reach + 1)) for bound in bounds))
        return df.withColumn("cell", F.explode(bins))

    weak_matches = explode_bins(matches.where("weak"), reach).alias("a")
    all_matches = explode_bins(matches, 0).alias("b")
    join_conditions = [
        *(
            F.col(f"a.{name}") == F.col(f"b.{name}")
            for name in (*DOC_KEY_COLUMNS, "scope", "cell")
        ),
        F.col("b.start") <= F.col("a.end") + reach,
        F.col("a.start") <= F.col("b.end") + reach,
        (F.col("a.role") == "secret") != (F.col("b.role") == "secret"),
    ]
    return weak_matches.join(all_matches, join_conditions, "left_semi").drop("cell")


def _extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract all matches, prefiltering with Arrow's regex kernel because most texts match no rule."""
    for batch in split_text_batches(batches):
        hits_by_rule = [
            pc.match_substring_regex(batch["text"], rule.pattern).tolist()
            for rule in DETECTION_RULES
        ]
        matches = [
            {name: batch[name][row].as_py() for name in DOC_KEY_COLUMNS} | match
            for row, rule_hits in enumerate(zip(*hits_by_rule))
            if any(rule_hits)
            for match in _scan_text(batch["text"][row].as_py(), rule_hits)
        ]
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)


def _scan_text(text: str, rule_hits: tuple[bool, ...]) -> Iterator[dict]:
    """Yield the matches in one text. A weak match ending where a strong one does is skipped as a duplicate."""
    scope_breaks = [match.start() for match in _SCOPE_BREAK_PATTERN.finditer(text)]
    strong_match_ends = set()
    for rule_index, rule in enumerate(DETECTION_RULES):
        for match in (
            re.finditer(rule.pattern, text, re.ASCII) if rule_hits[rule_index] else ()
        ):
            if len(match[match.lastindex or 0]) < rule.least:
                continue
            if not rule.weak:
                strong_match_ends.add(match.end())
            elif match.end() in strong_match_ends or match[0].isalpha():
                continue
            yield {
                "start": match.start(),
                "order": rule_index,
                "end": match.end(),
                "kind": rule.name,
                "role": rule.role,
                "weak": rule.weak,
                "scope": bisect_right(scope_breaks, match.start()),
            }


def _mask_spans(text: str, starts: list[int], ends: list[int], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in zip(starts, ends):
        if start > cursor or not segments:
            segments += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
