"""Detect and redact credentials in text, using a trigram index to prefilter regex matching.

The index is co-partitioned with the documents: each task builds posting lists for a chunk of texts, evaluates each
rule's trigram query against them, and runs the regex only on the candidates. Neither texts nor postings are shuffled.
A rule with no required trigrams, such as one for hexadecimal digits, runs on every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, struct

from starloom.llm.corpus import map_texts, select_texts, sanitized_text
from starloom.llm.trigrams import TrigramIndex, build_trigram_query
from starloom.schema import quoted

CHUNK_BYTES = 4 << 20

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """Detection rule: leftmost non-overlapping matches of ``pattern`` whose ``group`` has minimum length ``least``."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


# Generic patterns that detect secrets by shape alone.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{11,31}-----)?",
    ),
    Rule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}|\bgithub_pat_[A-Za-z0-9_]{22,}"),
    Rule("gitlab", r"\bglpat-[A-Za-z0-9_-]{20,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"\b[Bb]earer [A-Za-z0-9._~+/-]{24,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``: ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are ordered by start, then by rule; spans from different rules may overlap. Null or empty texts have no
    spans, and duplicate rows are preserved.
    """
    scan = _make_scanner(rules)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    result_type = "array<struct<kind:string,start:bigint,end:bigint>>"
    spans = map_texts(
        col("text"),
        lambda texts: pa.array(scan(texts), pa.list_(span_type)),
        result_type,
        CHUNK_BYTES,
    )
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace detected secrets with ``marker``, merging overlapping spans and keeping all rows and columns.

    If there is an ``n_chars`` column, it is recomputed for redacted texts. Null texts stay null.
    """
    scan = _make_scanner(rules)

    def redact(texts: pa.Array) -> pa.Array:
        updates = (
            _redact_spans(text.as_py(), spans, marker) if spans else None
            for text, spans in zip(texts, scan(texts))
        )
        return pa.array(updates, pa.string())

    redacted_text = map_texts(sanitized_text(), redact, "string", CHUNK_BYTES)
    with_redactions = docs.select(struct("*").alias("old"), redacted_text.alias("new"))
    columns = {name: col(f"old.{quoted(name)}") for name in docs.columns}
    for name, new_value in {"text": col("new"), "n_chars": length("new")}.items():
        if name in columns:
            columns[name] = coalesce(new_value, columns[name])
    return with_redactions.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _make_scanner(rules: Sequence[Rule]) -> Callable[[pa.Array], list[list[Span]]]:
    compiled_rules = [
        (rule, re.compile(rule.pattern, re.ASCII), build_trigram_query(rule.pattern))
        for rule in rules
    ]
    query_trigrams = {
        trigram for _, _, query in compiled_rules for trigram in query.trigrams()
    }

    def scan(texts: pa.Array) -> list[list[Span]]:
        index = TrigramIndex(texts, query_trigrams)
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in strings]
        for rule, pattern, query in compiled_rules:
            for row in index.candidates(query).tolist():
                for match in pattern.finditer(strings[row]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        spans_by_row[row].append((rule.kind, *match.span()))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]

    return scan


def _redact_spans(text: str, spans: Sequence[Span], marker: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
