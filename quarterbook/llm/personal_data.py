"""Detect personal data (PII) with patterns for verifiable formats and a skip-chain CRF otherwise."""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import udf

from quarterbook.llm.entity_tagger import SPANS_SCHEMA, fit_tagger, tag_entities
from quarterbook.llm.frames import (
    broadcast_with_classes,
    to_valid_utf8,
    with_arrow_columns,
)
from quarterbook.llm.planted_mentions import inject_synthetic_mentions
from quarterbook.llm.skip_chain import Field
from quarterbook.session import materialize, scratch_scope

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def bootstrap_tagger(
    docs: DataFrame, examples: int = 1000, *, key: str = "doc_id", text: str = "text"
) -> Field:
    """Train a CRF tagger on synthetic mentions injected into at most `examples` documents.

    It tags people, addresses, identity numbers, local phone numbers and secrets. Use `fit_tagger`
    if real labels are available.
    """
    with scratch_scope():
        training_docs = materialize(
            inject_synthetic_mentions(docs, examples, key=key, text=text)
        )
        return fit_tagger(training_docs, max_documents=2 * examples)


def find_personal_data(
    docs: DataFrame, tagger: Field, *, min_belief: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add `pattern_spans` and `spans` columns with the detected PII, sorted by start offset.

    Each span has a kind, a start and an exclusive end, with offsets in code points.
    `pattern_spans` holds email addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers; spans of different kinds may overlap. `spans` also includes the
    tagger's entities that score at least `min_belief` and do not overlap a pattern match.

    Each text is tagged as a single graph, regardless of length. Null and empty texts have no spans.
    All rows are preserved, including duplicates, and existing output columns are overwritten.
    """
    tagger_bc = broadcast_with_classes(docs.sparkSession, tagger)

    def detect_spans(texts: pa.Array) -> tuple:
        flagged_texts = zip(
            texts, pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        )
        regex_spans = [
            pattern_spans(value.as_py()) if may_match else []
            for value, may_match in flagged_texts
        ]
        spans = list(regex_spans)
        for text_id, entities in groupby(
            tag_entities(tagger_bc.value, texts, min_belief), lambda e: e[0]
        ):
            spans[text_id] = _merge_spans(
                regex_spans[text_id], [entity[1:] for entity in entities]
            )
        return regex_spans, spans

    return with_arrow_columns(
        docs,
        [to_valid_utf8(text)],
        detect_spans,
        f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
    )


def redact_spans(text: str = "text", spans: str = "spans") -> Column:
    """Return the text with each span replaced by a `[kind]` placeholder."""

    @udf("string", useArrow=True)
    def redact(content: str | None, row_spans: list | None) -> str | None:
        parts, cursor = [], 0
        for span in row_spans or []:
            parts += [content[cursor : span["start"]], f"[{span['kind']}]"]
            cursor = max(cursor, span["end"])
        return content and "".join(parts) + content[cursor:]

    return redact(to_valid_utf8(text), spans)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Find each kind's leftmost, non-overlapping matches that pass validation, in linear time."""
    detectors = {
        "ip": (_IP, _is_ip),
        "card": (_CARD, _is_card),
        "phone": (_PHONE, _is_phone),
    }
    spans = list(_find_emails(text))
    for kind, (pattern, is_valid) in detectors.items():
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    return all(
        not octet[:-3].strip("0") and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn = sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and luhn % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _merge_spans(regex_spans: list[tuple], entities: list[tuple]) -> list[tuple]:
    starts = [start for _, start, _ in regex_spans]
    max_ends = [0, *accumulate((end for _, _, end in regex_spans), max)]
    non_overlapping = [
        span for span in entities if max_ends[bisect_left(starts, span[2])] <= span[1]
    ]
    return sorted(regex_spans + non_overlapping, key=lambda span: span[1])
