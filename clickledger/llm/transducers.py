"""PII deobfuscation that tracks character offsets back to the source text."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from urllib.parse import unquote

# An edit replaces text[start:end] with a string. Transducers yield ordered, non-overlapping edits.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic and Greek letters, dashes and dots that resemble ASCII but are not mapped to it by NFKC.
_HOMOGLYPHS = {
    **dict(zip("асԁеһіјӏорԛѕԝху", "acdehijlopqswxy", strict=True)),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY", strict=True)),
    **dict(zip("αικνορυ", "aikvopu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict(zip("‐‑‒–−·•。", "-----...", strict=True)),
}

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# Multiplier words that repeat the following digit.
_MULTIPLES = {"double": 2, "triple": 3, "treble": 3}

# Words for "@" and "." in the same four languages.
_AT_NAMES = "at|ät|arobase|arroba"
_DOT_NAMES = "dot|punkt|point|punto"

# Common top-level domains. A bare "at" is treated as "@" only before a host ending in one of them.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|biz|io|co|eu|us|uk|ca|au|de|ch|fr|es|nl|ru"
)

_DIGITS = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGITS["oh"] = "0"
_DIGIT_NAME = "|".join(_DIGITS)
_DIGIT = rf"(?:{_DIGIT_NAME}|[0-9]++)\b"
_DIGIT_GAP = rf"(?: (?:{_DOT_NAMES}) |[ ,.-]{{1,2}})"

_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|[a-z]{3,6});|%(?:40|2b|2e)", re.I
)
_SPACED = "(?:[A-Za-z0-9@._+-] ){7,}"
_SPACED_RUN = re.compile(rf"(?<![\w@.+-]){_SPACED}[A-Za-z0-9]\b")
_MULTIPLE = rf"({'|'.join(_MULTIPLES)})[ -]({_DIGIT_NAME}|[0-9])"
_MULTIPLE_DIGIT = re.compile(rf"\b{_MULTIPLE}\b", re.I | re.A)
_NON_LATIN = re.compile(r"[^\x00-\x7f\xc0-\xff]")
_DIGIT_RUN = re.compile(rf"\b{_DIGIT}(?:{_DIGIT_GAP}{_DIGIT}){{2,}}+", re.I)
_PLUS_DIGITS = re.compile(r"\bplus ?(?=[0-9])", re.I)
_RUN_PART = re.compile(r"([^\W\d]+|[0-9]+)([ ,.-]*)")

_OPEN, _CLOSE = r"[\[({<]", r"[\])}>]"
_BRACKETED = re.compile(
    rf" ?{_OPEN} ?(?:({_AT_NAMES}|@)|{_DOT_NAMES}|\.) ?{_CLOSE} ?", re.I
)
_LOOSE_DOT = rf"[ _](?:{_DOT_NAMES}|\.)[ _]"
_ANY_DOT = rf"(?:{_LOOSE_DOT}|\.)"
_LOOSE_AT = rf"[ _](?:{_AT_NAMES})[ _]| @ ?|@ "
_HOST = re.compile(
    rf"({_LOOSE_AT}|@)(?:[a-z0-9-]{{1,63}}+{_ANY_DOT}){{1,6}}(?:{_TOP_LEVEL_DOMAINS})\b",
    re.I,
)
_MAILBOX = re.compile(rf"(?:[a-z0-9._%+-]+{_LOOSE_DOT}){{0,4}}[a-z0-9._%+-]+\Z", re.I)
_OBFUSCATED_IP = re.compile(rf"\b[0-9]{{1,3}}(?:{_ANY_DOT}[0-9]{{1,3}}){{3}}\b", re.I)
_DOTS = re.compile(_LOOSE_DOT, re.I)
_MAX_MAILBOX_LENGTH = 64


class Rewrite:
    """The edited ``text``, with a mapping from its offsets back to source offsets."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        self._starts, self._edits = [0], [(0, 0, 0)]
        parts, prev_end = [], 0
        for start, end, replacement in edits:
            new_start = self._edits[-1][0] + start - prev_end
            self._starts.append(new_start)
            self._edits.append((new_start + len(replacement), start, end))
            parts += source[prev_end:start], replacement
            prev_end = end
        self.text = "".join([*parts, source[prev_end:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span that produced ``text[start:end]``."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> tuple[int, int]:
        new_end, start, end = self._edits[bisect_right(self._starts, offset) - 1]
        delta = offset - new_end
        return (start, end) if delta < 0 else (end + delta, end + delta + 1)


def escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references, such as ``&#64;``, and percent-encoded symbols."""
    for match in _ESCAPE.finditer(text):
        if (decoded := html.unescape(unquote(match[0]))) != match[0]:
            yield *match.span(), decoded


def homoglyphs(text: str) -> Iterator[Edit]:
    """Normalize homoglyphs, full-width and styled characters to ASCII and remove invisible ones."""
    for match in _NON_LATIN.finditer(text):
        if (replacement := _to_ascii(match[0])) is not None:
            yield *match.span(), replacement


def spaced_characters(text: str) -> Iterator[Edit]:
    """Remove the spaces from runs of eight or more space-separated characters.

    An adjacent one-letter word is indistinguishable from the run and is merged into it.
    """
    for run in _SPACED_RUN.finditer(text):
        yield from ((pos, pos + 1, "") for pos in range(run.start() + 1, run.end(), 2))


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(dot)``, ``[.]`` and similar forms with their symbol, in any context."""
    for match in _BRACKETED.finditer(text):
        yield *match.span(), "@" if match[1] else "."


def multiple_digits(text: str) -> Iterator[Edit]:
    """Expand digit multipliers, e.g. "double five" to "five five"."""
    for match in _MULTIPLE_DIGIT.finditer(text):
        yield *match.span(), " ".join([match[2]] * _MULTIPLES[match[1].lower()])


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to numerals and join them, in runs of three or more numbers."""
    for run in _DIGIT_RUN.finditer(text):
        parts = list(_RUN_PART.finditer(text, *run.span()))
        digits = [_DIGITS.get(part[1].lower()) for part in parts]
        for part, digit, next_digit in zip(
            parts, digits, [*digits[1:], None], strict=True
        ):
            if digit:
                drop_separator = next_digit and "." not in part[2]
                yield part.start(), part.end(0 if drop_separator else 1), digit


def spelled_plus(text: str) -> Iterator[Edit]:
    """Replace "plus" with ``+`` before a digit, as in a country calling code."""
    return ((*match.span(), "+") for match in _PLUS_DIGITS.finditer(text))


def spelled_address(text: str) -> Iterator[Edit]:
    """Normalize spelled-out or space-padded dots between the octets of an IPv4 address."""
    for match in _OBFUSCATED_IP.finditer(text):
        yield from _find_dot_edits(text, *match.span())


def spelled_email(text: str) -> Iterator[Edit]:
    """Normalize spelled-out or space-padded ``@`` and ``.`` symbols in email addresses.

    To avoid false positives such as "Look at example.com", a bare "at" is replaced only if it has
    uppercase letters, the address has an obfuscated dot, or the mailbox is not purely alphabetic.
    """
    prev_end = 0
    for host in _HOST.finditer(text):
        mailbox = _MAILBOX.search(
            text, max(prev_end, host.start() - _MAX_MAILBOX_LENGTH), host.start()
        )
        if not mailbox:
            continue
        dot_edits = [
            *_find_dot_edits(text, *mailbox.span()),
            *_find_dot_edits(text, host.end(1), host.end()),
        ]
        if dot_edits or not (host[1] == " at " and mailbox[0].isalpha()):
            yield from sorted([*dot_edits, (*host.span(1), "@")])
            prev_end = host.end()


# Transducers in execution order, each with an RE2 prefilter that must match any text it changes.
CASCADE: dict[Transducer, str] = {
    escapes: f"(?i){_ESCAPE.pattern}",
    homoglyphs: _NON_LATIN.pattern,
    spaced_characters: _SPACED,
    bracketed_signs: f"(?i){_BRACKETED.pattern}",
    multiple_digits: f"(?i){_MULTIPLE}",
    spelled_digits: rf"(?i)(?:{_DIGIT_NAME}|[0-9])(?:{_DIGIT_GAP}(?:{_DIGIT_NAME}|[0-9]+)){{2}}",
    spelled_plus: r"(?i)plus ?[0-9]",
    spelled_address: rf"(?i)[0-9]{_LOOSE_DOT}[0-9]",
    spelled_email: rf"(?i)[a-z0-9-]{_ANY_DOT}(?:{_TOP_LEVEL_DOMAINS})",
}


def _find_dot_edits(text: str, start: int, end: int) -> Iterator[Edit]:
    return ((*match.span(), ".") for match in _DOTS.finditer(text, start, end))


@lru_cache(maxsize=1 << 16)
def _to_ascii(character: str) -> str | None:
    """Return the ASCII equivalent of a character, or None if there is none."""
    if unicodedata.category(character) == "Cf":
        return ""
    if (digit := unicodedata.digit(character, None)) is not None:
        return str(digit)
    normalized = _HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else None
