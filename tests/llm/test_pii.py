"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql.functions import size

from reelroute.llm import pii, queries
from tests.llm.corpus import read_texts
from tests.support import assert_rows, get_physical_plan, rows_of


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _core_spans(text: str) -> list[tuple[str, int, int]]:
    recognizers = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 13 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def _detect_pii_spans(docs, texts: list[str], **options) -> list[list[dict]]:
    return [
        spans
        for _, spans in rows_of(
            pii.with_pii(docs(texts), **options).select("doc_id", "pii")
        )
    ]


def test_query_matches_regex_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        spans = _core_spans(text)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        kinds = [kind for kind, _, _ in spans]
        expected.append(
            (doc_id, *map(kinds.count, ["email", "ip", "card", "phone"]), digest)
        )
    result = queries.detect_pii(spark, corpus_dir)
    assert_rows(result.drop("spans", "top_score"), expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))


def test_core_spans_match_regex_reference_on_random_fragments(docs):
    rng = random.Random(1)
    fragments = [
        *"_@.- \n",
        "a@b.c",
        "+1",
        "0255",
        "256",
        "1.2.3",
        "4111111111111111",
        "(202) 555",
        "é😀",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    actual = _detect_pii_spans(docs, texts, recognizers=pii.CORE_RECOGNIZERS)
    assert [[tuple(span.values())[:3] for span in spans] for spans in actual] == [
        *map(_core_spans, texts)
    ]


def test_detection_uses_checksums_and_context_keywords(docs):
    expected = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE89370400440532013001": [],
        "4111 1111 1111 1111 12/29": [("card_with_expiry", 0.75)],
        "card 4111 1111 1111 1112": [],
        "routing 011000015": [("routing_number", 0.65)],
        "routing 011000016": [],
        "123-45-6789": [],
        "123-45-6789 is my SSN": [("ssn", 0.75)],
        f"SSN {'and ' * 12} 123-45-6789": [],
        "call (202) 555-0100": [("local_phone", 0.75)],
        "call +1 (202) 555-0100": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.55)],
    }
    actual = _detect_pii_spans(docs, list(expected))
    assert [
        [(span["kind"], span["score"]) for span in spans] for spans in actual
    ] == list(expected.values())


def test_handles_long_runs_and_many_spans_without_overflow_or_hang(docs):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c" * 10_000,
    ]
    assert_rows(
        pii.with_pii(docs(texts)).select("doc_id", size("pii")),
        enumerate([0, 0, 0, 1, 10_000]),
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(docs):
    texts = [None, "", "\ufeff😀 a@b.c\ufeff, 10.0.0.1.", "x+12025550100@b.c é"]
    assert_rows(
        pii.redact_pii(docs(texts)),
        enumerate([None, "", "\ufeff😀 [EMAIL]\ufeff, [IP].", "[EMAIL] é"]),
    )
