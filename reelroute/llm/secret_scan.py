"""Detect secrets in documents by matching known patterns and finding incompressible strings near sensitive keywords.

Zstandard is primed with a dictionary of common corpus identifiers and the text around a candidate. The candidate's
compressed size then measures its novelty: an identifier made of known words adds few bytes, while a generated key
adds about one byte per character.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, size, when

from reelroute.llm import spans
from reelroute.llm.batches import map_text_batches, map_texts
from reelroute.llm.columns import stash_row, sanitize_text, with_struct_fields

# Patterns that are always reported, as (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
NOVEL = "novel"

# Compress each candidate in a separate block so it cannot affect how its context is encoded.
_END_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK
_BLOCK_HEADER_BYTES = 3

_SENSITIVE_KEYWORDS = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|bearer|authorization|auth\b|keys?\b|signature)"
_PREFILTER_PATTERN = "|".join(
    [_SENSITIVE_KEYWORDS, *(pattern for pattern, _ in SECRET_PATTERNS.values())]
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
# A line break with optional indentation, including the escaped form used in quoted strings.
_LINE_BREAK = r"[ \t]*(?:\r?\n|\r|(?:\\r)?\\n)[ \t]*"
_CONTINUATION = re.compile(
    rf"(?:\.\.?|{_LINE_BREAK})(?!-----)([A-Za-z0-9+/_-]+=?=?|=[A-Za-z0-9+/]{{4}}(?![\w+/-])|==?(?!=))"
)
_LINE_END = re.compile(rf"""{_LINE_BREAK}|["']|\Z""")
# Delimiters around the body of a key file. Encrypted keys have additional headers before the body.
_KEY_BEGIN = re.compile(
    rf"-----BEGIN [A-Z0-9 ]*KEY(?: BLOCK)?-----(?:{_LINE_BREAK}[\w-]+: [^\r\n\\]*)*(?:{_LINE_BREAK})*"
)
_KEY_END = re.compile(rf"{_LINE_BREAK}-----END ")
_PLAIN_WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+|[0-9-]+")
# Words of three or more letters in snake, kebab or camel case. Generated keys rarely match this pattern.
_IDENTIFIER = re.compile(
    r"\b(?:[A-Za-z][a-z]{2,19}(?:[A-Z_-][a-z]{2,19}){0,5}|[A-Z]{3,20}(?:_[A-Z]{2,20}){0,5})\b"
)

# Common configuration and placeholder words, included in the compression dictionary for every corpus.
COMMON_IDENTIFIERS = (
    "access account admin application authentication authorization bearer change client configuration connection "
    "credentials database default development encryption environment example expires generate handler header here "
    "insert manager missing name password placeholder private production provider public refresh replace request "
    "required response secret server service session settings signature storage string token user value variable your"
).split()


@dataclass(frozen=True)
class NoveltyRule:
    """Thresholds for detecting secrets that match no known pattern.

    A candidate must start within ``reach`` characters after a sensitive keyword. When compressed after
    ``context_chars`` characters of context from each side, it must add at least ``min_bytes`` in total and
    ``min_bytes_per_char`` per character. Short identifiers compress no better than short keys, so a candidate made of
    words must also add at least ``min_name_bytes``.

    A secret may span line breaks and dots, as in key files and signed tokens. Only its first fragment must be within
    ``reach``. Fragments that are too short or too compressible to qualify alone are reported along with the rest.
    """

    reach: int = 48
    context_chars: int = 512
    min_bytes: int = 12
    min_bytes_per_char: float = 0.75
    min_name_bytes: int = 16


def common_identifiers(
    docs: DataFrame, text: str = "text", n_identifiers: int = 4096
) -> list[str]:
    """Return the most common identifiers in documents that contain a sensitive keyword.

    Results are sorted by descending document frequency, with ties broken alphabetically.
    """

    def extract_identifiers(batch: pa.RecordBatch) -> list:
        texts = (
            batch["text"]
            .filter(pc.match_substring_regex(batch["text"], _SENSITIVE_KEYWORDS))
            .to_pylist()
        )
        return [
            [name for doc_text in texts for name in set(_IDENTIFIER.findall(doc_text))]
        ]

    names = map_text_batches(
        docs.select(sanitize_text(text).alias("text")),
        "name string",
        extract_identifiers,
    )
    doc_counts = names.groupBy("name").count().filter(col("count") > 1)
    return [
        row["name"]
        for row in doc_counts.orderBy(desc("count"), "name")
        .limit(n_identifiers)
        .collect()
    ]


def with_secrets(
    docs: DataFrame,
    text: str = "text",
    identifiers: Sequence[str] | None = None,
    rule: NoveltyRule = NoveltyRule(),
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end, novelty)`` sorted by start, then by kind in definition order.

    ``kind`` is a key of :data:`SECRET_PATTERNS` (leftmost, non-overlapping matches per kind) or ``novel`` for other
    strings that satisfy ``rule``. ``novelty`` is measured in compressed bytes per character. ``identifiers`` are added
    to the compression dictionary and default to the :func:`common_identifiers` of ``docs``. Null or empty text yields
    an empty array.
    """
    vocabulary = common_identifiers(docs, text) if identifiers is None else identifiers
    schema = (
        "secrets array<struct<kind: string, start: int, end: int, novelty: double>>"
    )
    return with_struct_fields(
        docs,
        map_texts(
            sanitize_text(text),
            schema,
            partial(_scan, _build_compression_dictionary(vocabulary), rule),
        ),
    )


def redact_secrets(
    docs: DataFrame, text: str = "text", length: str | None = None, **options
) -> DataFrame:
    """Replace each secret with a tag such as ``[HEX]`` and update the character count column ``length``, if given.

    Rows without secrets, including those with null text, are unchanged.
    """
    secrets_df = with_secrets(stash_row(docs, text), text, **options)
    redacted = secrets_df.withColumn(
        text, spans.replace_spans(col(text), col("secrets"), spans.kind_tag)
    )
    row = col("row").withField(text, col(text))
    if length:
        row = row.withField(
            length,
            when(size("secrets") > 0, F.length(text)).otherwise(col("row")[length]),
        )
    return redacted.select(row.alias("row")).select("row.*")


def _build_compression_dictionary(vocabulary: Sequence[str]) -> bytes:
    """Build a dictionary from all pairs of common words in three case styles, followed by ``vocabulary``.

    The most frequent identifiers go last, where back-references are cheapest.
    """
    words = [word for pair in combinations(COMMON_IDENTIFIERS, 2) for word in pair]
    return " ".join(
        [
            "_".join(words).upper(),
            "".join(map(str.title, words)),
            "_".join(words),
            *vocabulary[::-1],
        ]
    ).encode()


def _scan(dictionary: bytes, rule: NoveltyRule, texts: pa.Array) -> list:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(
        level=19, dict_data=zstd_dict, write_content_size=False
    )
    flags = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        [
            _find_secrets(texts[row].as_py(), compressor, rule) if flagged else []
            for row, flagged in enumerate(flags)
        ]
    ]


def _find_secrets(
    text: str, compressor: zstandard.ZstdCompressor, rule: NoveltyRule
) -> list[tuple]:
    def compressed_size(start: int, end: int) -> int:
        # Remove the value from its context so a repeated secret cannot be compressed against itself.
        value = text[start:end]
        window = rule.context_chars
        context = f"{text[end : end + window]} {text[max(0, start - window) : start]}".replace(
            value, ""
        ).encode()
        stream = compressor.compressobj(size=len(context) + len(value))
        _, block = (
            stream.compress(data) + stream.flush(_END_BLOCK)
            for data in (context, value.encode())
        )
        return len(block) - _BLOCK_HEADER_BYTES

    secrets = [
        (kind, *match.span(), compressed_size(*match.span(1)) / len(match[1]))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    secrets.sort(key=lambda secret: secret[1])
    starts = [secret[1] for secret in secrets]
    max_ends = [0, *accumulate((secret[2] for secret in secrets), max)]
    for fragments in _find_candidate_runs(text, rule.reach):
        added_bytes = [compressed_size(*fragment) for fragment in fragments]
        for index in _select_secret_fragments(text, fragments, added_bytes, rule):
            start, end = fragments[index]
            if max_ends[bisect_right(starts, start)] < end:
                secrets.append((NOVEL, start, end, added_bytes[index] / (end - start)))
    return sorted(secrets, key=lambda secret: secret[1])


def _find_candidate_runs(
    text: str, max_distance: int
) -> Iterator[list[tuple[int, int]]]:
    """Yield the fragment spans of each candidate that follows a sensitive keyword or key file header.

    Each run consists of the candidate and any continuations joined to it by line breaks or dots.
    """
    keyword_regex = re.compile(_SENSITIVE_KEYWORDS, re.ASCII)
    position = 0
    # After an escaped line break, the match starts one character early, at the "n" of the escape sequence.
    key_body_starts = {
        header.end() - offset
        for header in _KEY_BEGIN.finditer(text)
        for offset in (0, 1)
    }
    while match := _CANDIDATE.search(text, position):
        start, position = match.span()
        if _PLAIN_WORD.fullmatch(match[0]):
            continue
        if start in key_body_starts or keyword_regex.search(
            text, max(0, start - max_distance), start
        ):
            fragments = [match.span()]
            while continuation := _CONTINUATION.match(text, position):
                fragments.append(continuation.span(1))
                position = continuation.end()
                # A short fragment can only be followed by another token segment or a key file checksum.
                if not (
                    _CANDIDATE.match(continuation[1])
                    or text.startswith((".", "\n=", "\r\n="), position)
                ):
                    break
            yield fragments


def _select_secret_fragments(
    text: str,
    fragments: list[tuple[int, int]],
    added_bytes: list[int],
    rule: NoveltyRule,
) -> Sequence[int]:
    """Return the indices of the fragments in a run that belong to a secret, given their compressed sizes.

    At least one fragment must be novel. For a key file, every line is then selected. Otherwise, select the novel
    fragments, those that precede one, and continuations of the last one, excluding non-novel words and identifiers.
    A continuation either follows a dot or is a full line no longer than the previous fragment.
    """
    values = [text[start:end] for start, end in fragments]
    novel_indices = {
        index
        for index, value in enumerate(values)
        if _is_novel(value, added_bytes[index], rule)
    }
    if not novel_indices:
        return []
    if _KEY_END.match(text, fragments[-1][1]):
        return range(len(fragments))
    last = max(novel_indices)
    for start, end in fragments[last + 1 :]:
        is_wrapped = end - start <= len(values[last]) and _LINE_END.match(text, end)
        if _is_word_or_identifier(text[start:end]) or not (
            is_wrapped or text[start - 1] == "."
        ):
            break
        last += 1
    # An identifier before a key, such as in a dotted path, is not part of the secret.
    return [
        index
        for index in range(last + 1)
        if index in novel_indices or not _is_word_or_identifier(values[index])
    ]


def _is_novel(value: str, added_bytes: int, rule: NoveltyRule) -> bool:
    if not _CANDIDATE.match(value) or _PLAIN_WORD.fullmatch(value):
        return False
    if _is_word_or_identifier(value) and added_bytes < rule.min_name_bytes:
        return False
    return added_bytes >= max(rule.min_bytes, rule.min_bytes_per_char * len(value))


def _is_word_or_identifier(value: str) -> bool:
    return any(
        pattern.fullmatch(value.strip("_-=")) for pattern in (_PLAIN_WORD, _IDENTIFIER)
    )
