"""Licence detection by hashing normalised text, loosely following the SPDX matching guidelines.

Case, whitespace, punctuation, list numbers, copyright lines and equivalent spellings do not affect a licence, so
they are normalised away. The result is hashed and joined to the digests of known licences. A match must cover a
whole document, paragraph or line. A licence with a changed or added word is treated as a different licence and is
not reported. Documents are scanned once, and only their digests are shuffled.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    unhex,
    when,
)

from starloom.llm.corpus import select_texts, sanitized_text
from starloom.llm.known_licenses import known_texts
from starloom.operators.joins import lookup
from starloom.scratch import materialize

# Maps spelling variants to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# A copyright notice needs a symbol or a year, because a line of licence text may also start with "copyright".
# "All rights reserved" on the next line is treated as part of the notice.
_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_NOTICE = r"(?:copyright\h*+(?:\(c\)|©|[<\[]|\d{4})|©|\(c\)\h*+\d{4}).*+"
_COPYRIGHT_LINE = rf"{_COPYRIGHT_NOTICE}(?:\n{_LINE_PREFIX}all rights reserved[^\p{{L}}\p{{N}}\n]*+$)?"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h+\S)"

# Match scopes, from largest to smallest.
SCOPES = ("document", "paragraph", "line")


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licences and notices, with ``license`` and ``text`` columns."""
    licenses, texts = zip(*known_texts())
    return spark.createDataFrame(
        pa.table({"license": list(licenses), "text": list(texts)})
    )


def find_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with the largest matching ``scope``.

    ``catalogue`` has a ``license`` and a ``text`` per known variant. Texts without a letter or digit never match.
    """
    catalogue = default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    known_digests = (
        catalogue.select(
            "license", _digest(_normalize_lines(sanitized_text())).alias("digest")
        )
        .dropna()
        .distinct()
    )
    lines = col("lines")
    scopes = array(array(lines), split(lines, "\n\n"), split(lines, "\n"))
    normalized = select_texts(docs).select(
        "doc_id", _normalize_lines(col("text")).alias("lines")
    )
    by_scope = normalized.select("doc_id", posexplode(scopes).alias("scope", "parts"))
    parts = by_scope.filter("scope = 0 OR size(parts) > 1").select(
        "doc_id", "scope", explode("parts").alias("part")
    )
    digests = parts.select("doc_id", "scope", _digest(col("part")).alias("digest"))
    # Use a null-safe join; otherwise the optimizer adds a null filter that computes each digest a second time.
    matches = lookup(digests, materialize(known_digests), "digest", null_safe=True)
    return matches.groupBy("doc_id", "license").agg(
        lit(list(SCOPES))[F.min("scope")].alias("scope")
    )


def license_report(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and ``is_license`` (true if the whole document matches) for each row.

    A null or empty text has no licences. Rows with the same id, including a null id, share their results.
    """
    matches = find_licenses(docs, catalogue).groupBy("doc_id")
    matches = matches.agg(
        collect_set("license").alias("found"),
        bool_or(col("scope") == SCOPES[0]).alias("whole"),
    )
    return lookup(
        docs.select("doc_id"), matches, "doc_id", "left", null_safe=True
    ).select(
        "doc_id",
        coalesce(sort_array("found"), array()).alias("licenses"),
        coalesce("whole", lit(False)).alias("is_license"),
    )


def _normalize_lines(text: Column) -> Column:
    """Reduce text to lowercase letters, digits and newlines, with canonical spellings."""
    lowercased = replace(
        replace(lower(text), lit("\r\n"), lit("\n")), lit("&"), lit("and")
    )
    stripped = regexp_replace(
        lowercased, rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", ""
    )
    alphanumeric = regexp_replace(stripped, r"[^\p{L}\p{N}\n]++", "")
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        alphanumeric,
    )


def _digest(lines: Column) -> Column:
    joined = replace(
        replace(lines, lit("\n"), lit("")),
        lit("copyrightowner"),
        lit("copyrightholder"),
    )
    return when(lines.rlike("[^\n]"), unhex(sha2(joined, 256)))
