"""PII detection and redaction using regex matching, checksum validation and context-based scoring.

Everything is a column expression, so a scan needs neither a shuffle nor Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    forall,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from reelroute.llm import spans
from reelroute.llm.columns import let, sanitize_text, with_struct_fields

_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.1
# Context words suggesting that a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = "version|order|invoice|serial|isbn|sku|tracking|sample|dummy"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is a Java regular expression. Matches that pass ``is_valid`` get the base ``score``, which is boosted
    when the ``context`` pattern matches nearby. ``clue`` is a prefilter, written as the body of a character class:
    every match must contain one of its characters, so texts without any can be skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    is_valid: Callable[[Column], Column] = lambda match: lit(True)
    clue: str = "0-9"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def validate_digits(digits: Column) -> Column:
        checksum = _array_sum(transform(split(reverse(digits), ""), luhn_term))
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(match), validate_digits)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 characters, ignoring spaces, and passes the IBAN mod-97 check."""

    def update_remainder(acc: Column, char: Column) -> Column:
        code = F.ascii(char)
        return (
            when(char >= "A", acc * 100 + code - ord("A") + 10).otherwise(
                acc * 10 + code - ord("0")
            )
            % 97
        )

    rotated = regexp_replace(translate(match, " ", ""), "^(.{4})(.*)", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_routing_number(match: Column) -> Column:
    """Check that a nine-digit match passes the ABA routing checksum (weights 3, 7 and 1, modulo 10)."""
    weighted = transform(
        split(match, ""),
        lambda digit, index: digit.cast("int") * lit([3, 7, 1])[index % 3],
    )
    return _array_sum(weighted) % 10 == 0


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        "e-?mail|mailto|contact|courriel|correo",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.65,
        "ip|ipv4|host|server|client|address",
        _is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.75,
        "card|credit|debit|visa|mastercard|amex|carte|tarjeta|kreditkarte",
        is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.65,
        "phone|tel|telephone|call|mobile|cell|fax|telefon",
        lambda match: length(_extract_digits(match)).between(9, 15),
    ),
)

# Recognizers with a base score below the threshold only report matches near one of their context words.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        0.8,
        "iban|account|bank|konto|compte|cuenta",
        is_iban,
    ),
    Recognizer(
        "card_with_expiry",
        r"(?<![0-9])[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3} (?:0[1-9]|1[0-2])/(?:20)?[0-9]{2}\b",
        0.75,
        "card|credit|debit|visa|mastercard|cvv|expires?",
        lambda match: is_card_number(regexp_replace(match, " [0-9]+/[0-9]+", "")),
    ),
    Recognizer(
        "routing_number",
        r"\b[0-3][0-9]{8}\b",
        0.3,
        "routing|aba|rtn",
        is_routing_number,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        "ssns?|social security",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.4,
        "phone|tel|telephone|call|mobile|cell|fax",
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    context_chars: int = 40,
) -> Column:
    """Return an array of ``(kind, start, end, score)`` spans, in the order of ``recognizers`` and then by start.

    A context word within ``context_chars`` on either side raises a span's score, and a word such as "version" or
    "invoice" lowers it. Spans below ``min_score`` are dropped; the default keeps all ``CORE_RECOGNIZERS`` spans.
    """

    def find_spans(
        recognizer: Recognizer, full_text: Column, encoded: Column
    ) -> Column:
        def score_span(span: Column) -> Column:
            left_context = spans.slice_fixed_width(
                encoded, greatest(span["start"] - context_chars, lit(0)), span["start"]
            )
            context = concat_ws(
                " ",
                left_context,
                spans.slice_fixed_width(
                    encoded, span["end"], span["end"] + context_chars
                ),
            )
            boost = when(
                context.rlike(rf"(?i)\b(?:{recognizer.context})\b"), _CONTEXT_BOOST
            ).otherwise(0.0)
            penalty = when(
                context.rlike(rf"(?i)\b(?:{_NEGATIVE_CONTEXT_WORDS})\b"),
                _CONTEXT_PENALTY,
            ).otherwise(0.0)
            score = F.round(least(recognizer.score + boost - penalty, lit(1.0)), 6)
            kind = lit(recognizer.kind)
            start = span["start"]
            end = span["end"]
            return struct(
                kind.alias("kind"),
                start.alias("start"),
                end.alias("end"),
                score.alias("score"),
            )

        valid_spans = spans.regexp_spans(
            full_text, recognizer.pattern, recognizer.is_valid
        )
        return F.filter(
            transform(valid_spans, score_span), lambda span: span["score"] >= min_score
        )

    def scan_text(full_text: Column) -> Column:
        passes_prefilter = full_text.rlike(
            f"[{''.join(sorted({recognizer.clue for recognizer in recognizers}))}]"
        )
        detected = let(
            spans.encode_fixed_width(full_text),
            lambda encoded: concat(
                *(
                    find_spans(recognizer, full_text, encoded)
                    for recognizer in recognizers
                )
            ),
        )
        return when(passes_prefilter, detected).otherwise(array())

    return let(text, scan_text)


def with_pii(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Add a ``pii`` column of :func:`pii_spans`. Null or empty texts have no spans; different kinds may overlap."""
    return with_struct_fields(
        docs, struct(pii_spans(sanitize_text(text), **options).alias("pii"))
    )


def redact_pii(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``. Null texts and texts without PII are unchanged."""
    detected = pii_spans(sanitize_text(text), **options)
    return docs.withColumn(
        text,
        let(detected, lambda pii: spans.replace_spans(col(text), pii, spans.kind_tag)),
    )
