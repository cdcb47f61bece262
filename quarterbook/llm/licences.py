"""Detect licences by the digest of their canonical form, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: differences in case, whitespace, punctuation,
list markers, copyright lines and equivalent spellings are ignored. Any other difference changes
the digest.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from quarterbook.llm.frames import to_valid_utf8
from quarterbook.llm.licence_texts import (
    FULL_TEXT_DIGESTS,
    TERMS_DIGESTS,
    built_in_licences,
)
from quarterbook.operators.lookup import lookup

# Maps spelling variants to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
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

# Require a year or copyright sign, so a wrapped line starting "copyright notice" does not match.
_COPYRIGHT = (
    r"(?:copyright\h*(?:\(c\)|©|[\[<{]?(?:[0-9]{4}|year|yyyy))|©|\(c\)\h*[0-9]{4})"
)
_RIGHTS_RESERVED = r"\n[^\p{L}\n]*+all rights reserved"
_LIST_MARKER = r"\(?(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h)"
_LINE_PREFIX = rf"\n[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT}[^\n]*+(?:{_RIGHTS_RESERVED})?|{_LIST_MARKER})"


def scan_licences(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Match document, paragraph and line digests against known licences.

    `catalogue` has the columns `licence` and `text`, and defaults to the built-in catalogue. The
    result has `doc_id`, the text's canonical SHA-256 `digest`, `licence` if the full text matches
    one, and `notices`: the sorted licences matched by the full text, a paragraph or a line.

    Null and empty texts get the digest of the empty string and no licence. Long texts are not
    truncated. Rows are deduplicated by key (including null) and digest. If a text is listed under
    several licences, all appear in `notices` and `licence` is the first in sort order. Other input
    columns are ignored.
    """
    catalogue_digests = (
        _built_in_digests(docs.sparkSession)
        if catalogue is None
        else _compute_catalogue_digests(catalogue)
    )
    canonical_docs = docs.select(
        col(key).alias("doc_id"), canonicalize_lines(to_valid_utf8(text)).alias("lines")
    )
    paragraphs = when(col("lines").contains("\n\n"), split("lines", "\n\n")).otherwise(
        array()
    )
    doc_digests = canonical_docs.select(
        "doc_id",
        _digest(_join_canonical_lines(col("lines"))).alias("digest"),
        transform(
            concat(paragraphs, split("lines", "\n")),
            lambda part: _digest(_join_canonical_lines(part)),
        ).alias("parts"),
    )
    part_digest = explode(array_distinct(array_append("parts", col("digest"))))
    joined = lookup(
        doc_digests.select("doc_id", "digest", part_digest.alias("part_digest")),
        catalogue_digests.distinct(),
        ["part_digest"],
        "left",
    )
    is_full_text = col("part_digest") == col("digest")
    return (
        joined.filter(is_full_text | isnotnull("licence"))
        .groupBy("doc_id", lower(F.hex("digest")).alias("digest"))
        .agg(
            F.min(when(is_full_text, col("licence"))).alias("licence"),
            sort_array(collect_set("licence")).alias("notices"),
        )
    )


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(built_in_licences(), "licence string, text string")


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from `<licence>.txt` files, the layout used by the SPDX licence list."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.txt")
    licence_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(licence_id.alias("licence"), col("value").alias("text"))


def canonicalize_lines(text: Column) -> Column:
    """Normalize each line to the letters and digits used for licence matching."""
    lowercased = concat(lit("\n"), lower(coalesce(text, lit(""))))
    stripped = regexp_replace(
        _replace_all(lowercased, {"\r\n": "\n", "\r": "\n"}), _LINE_PREFIX, "\n"
    )
    normalized = _replace_all(stripped, EQUIVALENT_SPELLINGS | {" ": ""})
    return regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")


def _compute_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    canonical_text = _join_canonical_lines(canonicalize_lines(to_valid_utf8("text")))
    canonical_licences = catalogue.select(
        "licence", canonical_text.alias("form")
    ).filter("form != ''")
    return canonical_licences.select("licence", _digest("form").alias("part_digest"))


def _built_in_digests(spark: SparkSession) -> DataFrame:
    digest_rows = [*FULL_TEXT_DIGESTS.items(), *TERMS_DIGESTS.items()]
    precomputed = spark.createDataFrame(digest_rows, "licence string, digest string")
    return _compute_catalogue_digests(built_in_catalogue(spark)).union(
        precomputed.select("licence", unhex("digest"))
    )


def _join_canonical_lines(lines: Column) -> Column:
    return _replace_all(lines, {"\n": "", "copyrightowner": "copyrightholder"})


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements.items(), text
    )


def _digest(canonical_text: Column | str) -> Column:
    return unhex(sha2(canonical_text, 256))
