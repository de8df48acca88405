"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string

from pyspark.sql.functions import lit

from reelroute.llm import queries, secret_scan
from tests.llm.corpus import random_text, read_texts
from tests.support import assert_rows, rows_of

_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def _pattern_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _key(seed: int, length: int = 28) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def _detect_secret_spans(docs, texts: list[str], **options) -> list[list[tuple]]:
    rows = rows_of(
        secret_scan.with_secrets(docs(texts), **options).select("doc_id", "secrets")
    )
    return [[tuple(span.values())[:3] for span in spans] for _, spans in rows]


def test_query_matches_regex_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        spans = _pattern_spans(text)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *map([kind for kind, _, _ in spans].count, ["assign", "access", "hex"]),
                digest,
            )
        )
    assert_rows(
        queries.detect_secrets(spark, corpus_dir).drop("spans", "top_novelty"), expected
    )


def test_pattern_spans_match_regex_reference_on_random_fragments(docs):
    rng = random.Random(1)
    fragments = [
        "TOKEN",
        "apikey",
        "to\u212aen",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABC123",
        "0123456789abcdef",
        "é😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    pattern_spans = [
        [span for span in spans if span[0] != "novel"]
        for spans in _detect_secret_spans(docs, texts)
    ]
    assert pattern_spans == [*map(_pattern_spans, texts)]


def test_flags_random_keys_near_sensitive_keywords_as_novel(docs):
    texts = [
        f"{random_text(n, n)} Authorization: Bearer {_key(n)} {random_text(-n, n)}"
        for n in range(100)
    ]
    starts = [text.index(_key(n)) for n, text in enumerate(texts)]
    assert _detect_secret_spans(docs, texts) == [
        [("novel", start, start + 28)] for start in starts
    ]


def test_ignores_predictable_strings_and_keys_without_nearby_keywords(docs):
    texts = [
        f"checksum {_key(1)}",
        f"the key {random_text(1, 30)} {_key(1)}",
        "key = production_database_connection_string",
        "key = YOUR_PRIVATE_ACCESS_TOKEN_HERE",
        f"key = {'x9Y' * 12}",
        f"def zq_vorblax_kwimpf_juddr_v1(): pass\n{random_text(1, 9)} key = zq_vorblax_kwimpf_juddr_v2",
        "the key Donaudampfschifffahrtsgesellschaft",
    ]
    assert _detect_secret_spans(docs, texts) == [[]] * len(texts)


def test_compressor_is_primed_with_corpus_identifiers_but_not_leaked_keys(docs):
    texts = ["key = vorblax_kwimpf_juddr_quzzy"] * 2 + [
        f"key = {_key(1)} and again key = {_key(1)}"
    ] * 2
    assert [*map(len, _detect_secret_spans(docs, texts, identifiers=[]))] == [
        1,
        1,
        2,
        2,
    ]
    assert [*map(len, _detect_secret_spans(docs, texts))] == [0, 0, 2, 2]


def test_redaction_replaces_secrets_and_updates_length(docs):
    texts = [None, "", f"é token = '{'ab12' * 10}' ok", f"signature {_key(2)}."]
    redacted_df = secret_scan.redact_secrets(
        docs(texts).withColumn("size", lit(-1)), length="size"
    )
    assert_rows(
        redacted_df,
        [
            (0, None, -1),
            (1, "", -1),
            (2, "é [ASSIGN]' ok", 14),
            (3, "signature [NOVEL].", 18),
        ],
    )


def _redact_texts(docs, texts: list[str]) -> list[str]:
    return [text for _, text in rows_of(secret_scan.redact_secrets(docs(texts)))]


def _base64_lines(data: bytes) -> list[str]:
    return re.findall(".{1,64}", base64.b64encode(data).decode())


def test_pem_keys_are_fully_redacted(docs):
    # Synthetic keys built from random bytes, covering every final-line length and highly compressible lines.
    rng = random.Random(1)
    bodies = [_base64_lines(rng.randbytes(size)) for size in range(1153, 1201)]
    bodies.append(
        _base64_lines(
            b"abc" * 16 + rng.randbytes(96) + bytes(48) + rng.randbytes(48) + bytes(30)
        )
    )
    texts, expected = [], []
    for headers in (
        [],
        ["Proc-Type: 4,ENCRYPTED", f"DEK-Info: AES-128-CBC,{'0' * 32}", ""],
    ):
        prefix, suffix = ["-----BEGIN RSA PRIVATE KEY-----", *headers], [
            "-----END RSA PRIVATE KEY-----",
            "Thanks",
        ]
        for line_break in ("\n", "\r\n", "\n    "):
            texts += [line_break.join(prefix + body + suffix) for body in bodies]
            expected += [
                line_break.join(prefix + ["[NOVEL]"] * len(body) + suffix)
                for body in bodies
            ]
    assert _redact_texts(docs, texts) == [
        text.replace("0" * 32, "[HEX]") for text in expected
    ]
    (escaped,) = _redact_texts(docs, [texts[0].replace("\n", r"\n")])
    assert re.fullmatch(
        r"-----BEGIN RSA PRIVATE KEY-----(\\n?\[NOVEL\]){25}\\n-----END .*", escaped
    )


def test_jwts_and_line_wrapped_tokens_are_fully_redacted(docs):
    # Synthetic JWTs: the signatures are random characters.
    parts = [
        b'{"alg":"HS256","typ":"JWT"}',
        b'{"sub":"4711","name":"Nobody","iat":1500000000}',
        b'["read"],' * 30,
    ]
    header, *payloads = (
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in [*parts, b"{}"]
    )
    texts = [
        f"Authorization: Bearer {header}.{payload}.{_key(1, size)}. Done"
        for payload in payloads
        for size in (8, 43, 342)
    ]
    assert _redact_texts(docs, texts) == [
        "Authorization: Bearer [NOVEL].[NOVEL].[NOVEL]. Done"
    ] * len(texts)
    wrapped = "secret: " + "\n".join(_base64_lines(random.Random(1).randbytes(148)))
    assert _redact_texts(docs, [wrapped]) == ["[ASSIGN]\n[NOVEL]\n[NOVEL]\n[NOVEL]"]


def test_redaction_preserves_text_after_secret(docs):
    # The keys are synthetic.
    suffixes = [
        "\nproduction_database_connection_string\n",
        ".json",
        "\nThanks",
        "\nx1 = 2",
        "\n=====\n",
    ]
    suffixes.append(f"\n{random_text(1, 30)}\n{_key(2)}")
    assert _redact_texts(docs, [f"key {_key(1)}{suffix}" for suffix in suffixes]) == [
        f"key [NOVEL]{suffix}" for suffix in suffixes
    ]


def test_redacts_12_to_15_character_random_keys_but_not_identifiers(docs):
    # The keys are synthetic.
    prefixes = ["pwd=", "passphrase: ", "Bearer "]
    texts = [prefix + _key(size, size) for size in range(12, 16) for prefix in prefixes]
    assert _redact_texts(docs, texts) == [f"{prefix}[NOVEL]" for prefix in prefixes] * 4
    identifier_texts = [
        f"key = {name}"
        for name in (
            "max_line_width",
            "readFromDisk",
            "RETRY_TIMEOUT",
            "--dry-run-only",
        )
    ]
    assert _redact_texts(docs, identifier_texts) == identifier_texts
