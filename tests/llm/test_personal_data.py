"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm.jobs import personal_data_spans
from clickledger.llm.personal_data import (
    DETECTORS,
    find_personal_data,
    find_identifiers,
)
from clickledger.llm.transducers import CASCADE
from tests.llm.corpora import documents, sort_rows, generate_edge_case_rows

OBFUSCATED_PII = [
    ("email", "jane [at] example (dot) com"),
    ("email", "jane dot doe at mail dot example dot org"),
    ("email", "jane.42 at example.com"),
    ("email", "jane AT example.com"),
    ("email", "jane @ example . com"),
    ("email", "jane@example[.]com"),
    ("email", "juan arroba ejemplo punto es"),
    ("email", "jаne＠ехample．com"),
    ("email", "ja\u200bne@exam\u00adple.com"),
    ("email", "oﬃce@example.com"),
    ("email", "&#106;ane&#x40;example&period;co&#109;"),
    ("email", "jane%40example.com"),
    ("email", "jane&#65312;example.com"),
    ("email", "j a n e @ e x a m p l e . c o m"),
    ("ip", "1 9 2 . 0 . 2 . 1 7"),
    ("ip", "192 dot 0 dot 2 dot 17"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one " + "one " * 11 + "one"),
    ("card", "４１１１ １１１１ 1111 ١١١١"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+1 202 Five-Five-Five 0143"),
    ("phone", "plus one two oh two triple five oh one double four"),
    ("phone", "%2B1&nbsp;202&nbsp;555&nbsp;0143"),
    ("phone", "plus vier neun drei null fünf fünf fünf null eins"),
]

NON_PII_TEXTS = [
    "Look at example.com, or meet me at noon on the dot.",
    "One, two, three: she scored nine points at the point of no return.",
    "Version 1.2.3 costs 4111 1111 1111 1112 or 999.1.1.1, plus 20 percent.",
    "Q&amp;A: a double six beats 50%40 odds, a b c d e f g h and &nosuch; &#9999999; too.",
    "Привет, это обычный текст — без адресов.",
]

DIGIT_NAMES = "zero one two three four five six seven eight nine".split()

OBFUSCATORS = {
    "references": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "full width": lambda text: re.sub(
        "[!-~]", lambda match: chr(ord(match[0]) + 0xFEE0), text
    ),
    "invisible gaps": "\u200b".join,
    "Cyrillic": lambda text: text.translate(str.maketrans("aceop", "асеор")),
    "brackets": lambda text: text.replace(".", " [dot] ").replace("@", " (at) "),
    "spaces": lambda text: " ".join(re.sub("[ ()]", "", text)) if "." in text else text,
    "digit names": lambda text: (
        text
        if "@" in text or "(" in text
        else re.sub(
            "[0-9]+",
            lambda match: " ".join(DIGIT_NAMES[int(d)] for d in match[0]),
            text,
        )
    ),
}


def find_reference_spans(text):
    def is_luhn_valid(digits):
        values = [
            int(d) * (1 + position % 2) for position, d in enumerate(reversed(digits))
        ]
        return sum(value // 10 + value % 10 for value in values) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda m, d: True,
        ),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m, d: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m, d: 13 <= len(d) <= 19 and is_luhn_valid(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


pieces = [
    "a",
    "_",
    "@",
    ".",
    "b.c",
    "-",
    " ",
    "+",
    "(",
    "1",
    "25",
    "0256",
    "1.2",
    "4111111111111111",
]
pieces += ["😀", "\u200b", "ﬃ", " at ", " dot ", "com", "[at]", "one ", "plus "]
pieces += ["&#64;", "%40", "a b c d ", "double "]


@settings(deadline=None, max_examples=1_500, database=None, derandomize=True)
@given(st.lists(st.sampled_from(pieces), max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_and_all_spans_are_in_bounds(text):
    spans = find_identifiers(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(st.lists(st.sampled_from(pieces), max_size=30).map("".join))
def test_skipping_unmatched_transducers_preserves_results(text):
    matched_steps = [
        step
        for step in CASCADE
        if pc.match_substring_regex(text, CASCADE[step]).as_py()
    ]
    assert find_identifiers(text, matched_steps) == find_identifiers(text)


@pytest.mark.parametrize("disguise", OBFUSCATORS.values(), ids=OBFUSCATORS)
def test_detects_all_sample_identifiers_after_obfuscation(sample_texts, disguise):
    known_spans = [
        (text, *span)
        for text in sample_texts.values()
        for span in find_reference_spans(text)
    ]
    assert {kind for _, kind, *_ in known_spans} == set(DETECTORS)
    for text, kind, start, end in known_spans:
        obfuscated = disguise(text[start:end])
        spans = find_identifiers(text[:start] + obfuscated + text[end:])
        end = start + len(obfuscated)
        if kind == "email" and disguise is OBFUSCATORS["spaces"]:
            start -= len(re.search(r"(\b[A-Za-z0-9] )*\Z", text[:start])[0])
        assert (kind, start, end) in [span[:3] for span in spans], obfuscated


def test_obfuscated_identifiers_map_to_source_offsets(spark):
    texts = [f"😀 ﬁrst\u200b: {obfuscated}; é" for _, obfuscated in OBFUSCATED_PII]
    rows = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, text, (kind, obfuscated) in zip(rows, texts, OBFUSCATED_PII, strict=True):
        assert [(s.kind, text[s.start : s.end]) for s in row.spans if s.disguised] == [
            (kind, obfuscated)
        ]
        assert row.redacted == f"😀 ﬁrst\u200b: [{kind.upper()}]; é"


def test_redacts_standalone_obfuscated_identifiers(spark):
    result_df = find_personal_data(
        documents(spark, enumerate(obfuscated for _, obfuscated in OBFUSCATED_PII))
    )
    expected = [(n, f"[{kind.upper()}]") for n, (kind, _) in enumerate(OBFUSCATED_PII)]
    assert sort_rows(result_df.select("doc_id", "redacted").collect()) == sort_rows(
        expected
    )


def test_no_false_positives_on_prose_edge_cases_or_long_repetitions(spark, rng):
    repetitive_texts = [
        "a" * 1_000_000 + "@",
        "7" * 1_000_000,
        "@" * 200_000,
        "one " * 50_000,
        " at a." * 50_000,
    ]
    rows = [*enumerate(NON_PII_TEXTS + repetitive_texts), *generate_edge_case_rows(rng)]
    expected = [(row[0], [], row[1] or "") for row in rows]
    assert sort_rows(find_personal_data(documents(spark, rows)).collect()) == sort_rows(
        expected
    )
    assert find_personal_data(documents(spark, [])).collect() == []


def test_job_matches_reference_spans_on_sample(spark, sample_dir, sample_texts):
    rows = personal_data_spans(spark, sample_dir).orderBy("doc_id").collect()
    for row, text in zip(rows, sample_texts.values(), strict=True):
        spans = find_reference_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert any(row.spans for row in rows)
