"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Detectors run on the original text, and again after a cascade of transducers has deobfuscated it.
Matches in the normalized text are mapped back to character offsets in the source.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickledger.llm.rows import sanitize_text
from clickledger.llm.tasks import map_texts
from clickledger.llm.transducers import CASCADE, Rewrite, Transducer

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IDENTIFIER_PREFILTER = r"@|[0-9]"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Identifier(NamedTuple):
    """A detected PII span. Offsets count code points of the source, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the identifier ``spans`` and the ``redacted`` text for each row.

    Spans have the fields of :class:`Identifier` and are ordered by kind as in :data:`DETECTORS`,
    then by start. Spans of different kinds may overlap. Null text is treated as empty. Rows are
    processed independently, in time linear in their length, so null and duplicate ids pass through.
    """
    texts = docs.select(docs["doc_id"].cast("long"), sanitize_text())
    spans = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    return map_texts(texts, _scan_batch, f"doc_id long, spans {spans}, redacted string")


def find_identifiers(
    text: str, triggered: Collection[Transducer] = CASCADE
) -> list[Identifier]:
    """Find all plain identifiers, plus obfuscated ones not covered by a plain one of the same kind.

    Transducers that are not in ``triggered`` are skipped until an earlier one has changed the text.
    """
    rewrites, normalized = [], text
    for transducer in CASCADE:
        if rewrites or transducer in triggered:
            rewrite = Rewrite(normalized, transducer(normalized))
            if rewrite.text != normalized:
                rewrites.append(rewrite)
                normalized = rewrite.text

    identifiers = []
    for kind, detect in DETECTORS.items():
        plain_spans = list(detect(text))
        spans = dict.fromkeys(plain_spans, False)
        for span in detect(normalized) if rewrites else ():
            for rewrite in reversed(rewrites):
                span = rewrite.source_span(*span)
            n_preceding = bisect_right(plain_spans, (span[0], len(text)))
            if not n_preceding or plain_spans[n_preceding - 1][1] < span[1]:
                spans[span] = True
        identifiers += [
            Identifier(kind, *span, is_obfuscated)
            for span, is_obfuscated in sorted(spans.items())
        ]
    return identifiers


def redact(text: str, identifiers: Collection[Identifier]) -> str:
    """Replace each identifier with a tag like ``[EMAIL]``. Overlapping ones share the first tag."""
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        identifiers, key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    def match_rows(pattern: str) -> list[bool]:
        return pc.match_substring_regex(batch["text"], pattern).to_pylist()

    prefilter_mask = match_rows(_IDENTIFIER_PREFILTER)
    trigger_masks = {
        transducer: match_rows(pattern) for transducer, pattern in CASCADE.items()
    }
    spans = [[]] * len(batch)
    redacted = [None] * len(batch)
    for row, passes_prefilter in enumerate(prefilter_mask):
        triggered = [
            transducer for transducer, mask in trigger_masks.items() if mask[row]
        ]
        if passes_prefilter or triggered:
            text = batch["text"][row].as_py()
            spans[row] = find_identifiers(text, triggered)
            redacted[row] = redact(text, spans[row])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
            "redacted": pc.coalesce(
                pa.array(redacted, batch["text"].type), batch["text"]
            ),
        }
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield e-mail spans, matching from ``@`` as a left-to-right scan is quadratic on long words."""
    cursor = 0
    for host in _AT_HOST.finditer(text):
        start = cursor + len(text[cursor : host.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = host.start() + 1
        if start < host.start():
            yield start, (cursor := host.end())


def _checked(
    pattern: re.Pattern[str], is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


DETECTORS = {
    "email": _find_emails,
    "ip": _checked(_IP, _is_ip),
    "card": _checked(_CARD, _is_card),
    "phone": _checked(_PHONE, _is_phone),
}
