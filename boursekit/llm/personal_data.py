"""PII detection and masking for email addresses, IP addresses, card numbers and phone numbers, even if obfuscated.

The same detectors run on both the original and the normalised text. Matches in the normalised text
are mapped back to source offsets, so masking leaves all other text unchanged.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from boursekit.llm.deobfuscation import PREFILTER_PATTERN, normalise
from boursekit.llm.texts import map_texts

PII_KINDS = ("email", "ip", "card", "phone")
# (kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, is_plain: boolean>>"
SLICE_BYTES = 2**23

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(text: Column | str) -> Column:
    """Return the PII spans of each text as an array of `kind`, `start`, `end` and `is_plain` structs.

    Offsets are in code points of the source text, and `end` is exclusive. A span is plain if it matches
    without normalisation. Spans are sorted in `PII_KINDS` order, then by position, and may overlap.
    A null or empty text has no spans. Runtime is linear in the text length.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_plain": pa.bool_(),
        }
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(_matches_prefilter(texts)).to_pylist():
            spans_by_row[row] = [
                (*span, is_plain)
                for span, is_plain in find_all_spans(texts[row].as_py()).items()
            ]
        return pa.array(spans_by_row, pa.list_(span_type))

    return map_texts(text, lambda: detect_batch, SPANS_SCHEMA, SLICE_BYTES)


def masked_text(text: Column | str) -> Column:
    """Return each text with its PII replaced by placeholders such as `[EMAIL]`, or null if it has no PII.

    Overlapping spans are merged and use the placeholder of the first span.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked: list[str | None] = [None] * len(texts)
        for row in pc.indices_nonzero(_matches_prefilter(texts)).to_pylist():
            masked[row] = _mask(texts[row].as_py())
        return pa.array(masked, texts.type)

    return map_texts(text, lambda: mask_batch, "string", SLICE_BYTES)


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass validation."""
    # Scan backwards from the @ sign to avoid attempting a match at every character of a long word.
    lower_bound = 0
    for match in AT_DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : match.start()].rstrip(MAILBOX_CHARACTERS)
        )
        lower_bound = match.start()
        if start < match.start():
            lower_bound = match.end()
            yield "email", start, match.end()
    for match in IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if (
            len(match[0]) >= 13
            and 13 <= len(digits := _extract_digits(match[0])) <= 19
            and _passes_luhn(digits)
        ):
            yield "card", *match.span()
    for match in PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def find_all_spans(text: str) -> dict[Span, bool]:
    """Return the sorted plain and obfuscated spans of a text, each mapped to whether it is plain."""
    plain_spans = set(find_plain_spans(text))
    normalised = normalise(text)
    normalised_spans = (
        set(find_plain_spans(normalised.text))
        if normalised.alignments
        else set(plain_spans)
    )
    if normalised_spans:
        # A number adjacent to another identifier fails the length check until that identifier is masked.
        normalised_spans.update(
            find_plain_spans(
                _replace(normalised.text, normalised_spans, keep_length=True)
            )
        )
    spans = plain_spans | {
        (kind, *normalised.source_span(start, end))
        for kind, start, end in normalised_spans
    }
    return {
        span: span in plain_spans
        for span in sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span))
    }


def _matches_prefilter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, PREFILTER_PATTERN)


def _mask(text: str) -> str | None:
    spans = set(find_all_spans(text))
    return _replace(text, spans, keep_length=False) if spans else None


def _replace(text: str, spans: set[Span], keep_length: bool) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        parts.append(text[cursor:start])
        if keep_length:
            parts.append("#" * (end - max(start, cursor)))
        elif start >= cursor:
            parts.append(f"[{kind.upper()}]")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]", "", number)


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0
