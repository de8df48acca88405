"""Compute exact token counts for every prefix of a text, so token budgets can be checked without re-encoding.

A sequence of pieces is a valid byte-pair encoding if and only if every adjacent pair re-encodes to itself. Of the
pieces that end at a given position, exactly one can therefore follow the last piece of the preceding prefix, giving

    count[end] = count[end - length of that piece] + 1.

The recurrence restarts between any two characters that are never adjacent within a vocabulary piece. This splits the
text into word-like units, which are deduplicated and solved once per batch. Backtracking through the last pieces from
the end of a unit recovers its tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    greatest,
    least,
    left,
    lit,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from reelroute.llm import arrays
from reelroute.llm.batches import map_texts
from reelroute.llm.columns import sanitize_text, with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# This character is not in any model's vocabulary, so no merge can cross it.
_SENTINEL = "\U0010ffff"
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_STEPS = (0x80, 0x800, 0x10000)
_PAIR_CACHE_SLOTS = 2**21
# Below this many remaining units, a scalar loop is faster than vectorized operations.
_FEW_UNITS = 16
_SELF_TEST_TEXT = "  The ﬁrst  unbelievably\tlong-winded cafés,\n1234 \U0001f9ff "


def resolve_model_path(folder: str | None = None, name: str = DEFAULT_MODEL) -> str:
    """Return the path to a model in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_token_counts(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    budgets: Sequence[int] = (),
    keep_prefixes: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``chars_within``, the length of the longest prefix that fits each of ``budgets``.

    With ``keep_prefixes``, also add ``prefix_tokens``, where element ``i`` is the token count of the first ``i`` code
    points encoded in isolation. Store it for later use with :func:`tokens_in_prefix` and :func:`truncate`. BOS and EOS
    tokens are not counted, and null or empty text has 0 tokens.

    The model must be a SentencePiece BPE model with byte fallback and no text normalization; other models are
    rejected. The model file is only needed on the driver.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("A token budget cannot be negative")
    schema = (
        "n_tokens bigint, chars_within array<int>"
        + ", prefix_tokens array<int>" * keep_prefixes
    )
    return with_struct_fields(
        docs,
        map_texts(
            sanitize_text(text),
            schema,
            partial(_count_tokens, PrefixCounter(model_path), budgets),
        ),
    )


def with_token_ids(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the tokens counted by :func:`with_token_counts`. Null or empty text yields an empty array."""
    return with_struct_fields(
        docs,
        map_texts(
            sanitize_text(text),
            "token_ids array<int>",
            partial(_encode_texts, PrefixCounter(model_path)),
        ),
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the full text if it is shorter."""
    return prefix_tokens[least(greatest(n_chars, lit(0)), size(prefix_tokens) - 1)]


def truncate(text: Column, prefix_tokens: Column, budget: Column) -> Column:
    """Return the longest prefix with at most ``budget`` tokens.

    Every prefix is checked because the token count can decrease as a word gets longer.
    """
    return left(
        text,
        array_max(
            transform(
                prefix_tokens, lambda count, length: when(count <= budget, length)
            )
        ),
    )


class PrefixCounter:
    """Count prefix tokens using lookup tables built from a SentencePiece BPE vocabulary."""

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        regular_ids = (
            n
            for n in range(len(model))
            if not (model.is_control(n) | model.is_unknown(n) | model.is_byte(n))
        )
        vocab = {model.id_to_piece(piece_id): piece_id for piece_id in regular_ids}
        # Reserve two IDs beyond the model's range for out-of-vocabulary characters and the start of a unit.
        self._unknown = len(model)
        self._start = len(model) + 1
        self._spelling = {piece_id: piece for piece, piece_id in vocab.items()}
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._length = np.ones(len(model) + 1, np.int64)
        self._shorter = np.full(len(model) + 1, self._unknown)
        for piece, piece_id in vocab.items():
            suffixes = (
                vocab[piece[i:]] for i in range(1, len(piece)) if piece[i:] in vocab
            )
            self._length[piece_id], self._shorter[piece_id] = len(piece), next(
                suffixes, self._unknown
            )

        symbols = {
            char: symbol
            for symbol, char in enumerate(sorted(set("".join(vocab))), start=1)
        }
        self._n_symbols = len(symbols) + 1
        self._symbol = np.zeros(ord(max(symbols)) + 2, np.uint16)
        self._symbol[[*map(ord, symbols), ord(" ")]] = [
            *symbols.values(),
            symbols[_SPACE_MARK],
        ]
        self._joined = np.unique(
            [
                symbols[a] * self._n_symbols + symbols[b]
                for p in vocab
                for a, b in pairwise(p)
            ]
        )

        # Build a trie of reversed pieces. Edge n leads to node n + 1 and is keyed by its parent node and symbol.
        suffixes = sorted({piece[i:] for piece in vocab for i in range(len(piece))})
        node_ids = {suffix: node_id for node_id, suffix in enumerate(["", *suffixes])}
        self._edges = pd.Index(
            [
                node_ids[suffix[1:]] * self._n_symbols + symbols[suffix[0]]
                for suffix in suffixes
            ]
        )
        self._piece_at = np.array([vocab.get(suffix, -1) for suffix in suffixes])

        self._tables: tuple[np.ndarray, np.ndarray] | None = None
        expected = [
            len(model.encode(_SELF_TEST_TEXT[:length]))
            for length in range(len(_SELF_TEST_TEXT) + 1)
        ]
        if self.prefix_tokens([_SELF_TEST_TEXT])[0].tolist() != expected:
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback that leaves text as it is"
            )

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_tables": None}

    def prefix_tokens(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token count of every prefix of each text, from the empty prefix to the full text."""
        deltas, text_offsets, oov_positions, oov_code_points = self._by_units(
            texts, self._steps
        )
        deltas[oov_positions] = _utf8_lengths(oov_code_points)
        prefix_counts = [
            np.cumsum(deltas[start:end], dtype=np.int32)
            for start, end in pairwise(text_offsets.tolist())
        ]
        for counts in prefix_counts:
            counts[0] = 0
        return prefix_counts

    def token_ids(self, texts: list[str]) -> pa.ListArray:
        """Return the token IDs of each text, using byte fallback for out-of-vocabulary characters."""
        pieces, text_offsets, oov_positions, oov_code_points = self._by_units(
            texts, self._final_pieces
        )
        n_ids = (pieces >= 0).astype(np.int64)
        n_ids[oov_positions] = _utf8_lengths(oov_code_points)
        n_ids[text_offsets[:-1][np.diff(text_offsets) == 1]] = 0
        ids = np.repeat(pieces, n_ids)
        fallback_bytes = oov_code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(n_ids)[text_offsets], ids
        )

    def _by_units(
        self, texts: list[str], solve: Callable[..., np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Split the texts into units and apply ``solve`` to the distinct units.

        Return the per-character results, the text offsets, and the positions and code points of out-of-vocabulary
        (OOV) characters.
        """
        if self._tables is None:
            self._tables = np.zeros(self._n_symbols**2, bool), np.full(
                _PAIR_CACHE_SLOTS, -1
            )
            self._tables[0][self._joined] = True
        # SentencePiece prepends a space to every text.
        code_points = arrays.code_points(f" {' '.join(texts)}")
        text_offsets = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
        symbols = self._symbol.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._tables[0][
            symbols[:-1].astype(np.int64) * self._n_symbols + symbols[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        unit_ids, unit_symbols, unit_offsets = arrays.deduplicate_groups(
            symbols, boundaries
        )
        values = solve(unit_symbols, unit_offsets)[
            arrays.concat_ranges(unit_offsets[unit_ids], np.diff(boundaries))
        ]
        oov_positions = np.flatnonzero(symbols == 0)
        return values, text_offsets, oov_positions, code_points[oov_positions]

    def _steps(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the change in token count at each character of each unit."""
        _, counts = self._recurrence(symbols, offsets)
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = 1
        return deltas

    def _final_pieces(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ID of the piece ending at each character in its unit's full encoding, or -1 if there is none."""
        last_pieces, _ = self._recurrence(symbols, offsets)
        final_pieces = np.full(len(symbols), -1, np.int32)
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        while len(positions):
            final_pieces[positions] = last_pieces[positions]
            positions = positions - self._length[last_pieces[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return final_pieces

    def _recurrence(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the last piece and token count for every prefix of each unit, vectorized across units."""
        longest = self._longest_pieces(symbols, offsets)
        last_pieces = np.zeros(len(symbols), np.int64)
        counts = np.zeros(len(symbols), np.int32)
        starts, ends, depth = offsets[:-1], offsets[1:], 0
        while len(starts) >= _FEW_UNITS:
            positions = starts + depth
            pieces = longest[positions]
            while len(positions):
                prev_end = positions - self._length[pieces]
                is_first = self._length[pieces] > depth
                last_pieces[positions], counts[positions] = (
                    pieces,
                    np.where(is_first, 0, counts[prev_end]) + 1,
                )
                to_check = np.flatnonzero(self._length[pieces] > 1)
                prev_pieces = np.where(is_first, self._start, last_pieces[prev_end])
                invalid = to_check[
                    ~self._follow(prev_pieces[to_check], pieces[to_check])
                ]
                positions = positions[invalid]
                pieces = self._shorter[pieces[invalid]]
            depth += 1
            starts, ends = starts[ends - starts > depth], ends[ends - starts > depth]

        pair_cache: dict[tuple[int, int], bool] = {}
        for start, end in zip(starts.tolist(), ends.tolist()):
            for position, piece in enumerate(
                longest[start + depth : end].tolist(), start + depth
            ):
                while (prev_end := position - self._length.item(piece)) < position - 1:
                    pair = (
                        self._start if prev_end < start else last_pieces.item(prev_end),
                        piece,
                    )
                    if pair not in pair_cache:
                        pair_cache[pair] = self._encode_to_themselves([pair])[0]
                    if pair_cache[pair]:
                        break
                    piece = self._shorter.item(piece)
                last_pieces[position], counts[position] = piece, (
                    1 if prev_end < start else counts[prev_end] + 1
                )
        return last_pieces, counts

    def _longest_pieces(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the longest piece that ends at each position without crossing a unit boundary."""
        longest = np.full(len(symbols), self._unknown)
        max_lengths = arrays.concat_ranges(1, np.diff(offsets))
        positions = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        length = 0
        while len(positions):
            edges = self._edges.get_indexer(
                nodes * self._n_symbols + symbols[positions - length]
            )
            length += 1
            is_piece = (edges >= 0) & (self._piece_at[edges] >= 0)
            longest[positions[is_piece]] = self._piece_at[edges[is_piece]]
            can_extend = (edges >= 0) & (max_lengths[positions] > length)
            positions = positions[can_extend]
            nodes = edges[can_extend] + 1
        return longest

    def _follow(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Check whether each piece can follow the previous piece in a valid encoding.

        Each cache entry stores the pair key in its upper bits and the result in its lowest bit.
        """
        cache = self._tables[1]
        pair_keys = prev_pieces * self._start + pieces
        slots = arrays.hash64(pair_keys).view(np.int64) & (_PAIR_CACHE_SLOTS - 1)
        entries = cache[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            is_valid = self._encode_to_themselves(
                [divmod(key, self._start) for key in new_keys.tolist()]
            )
            cache[slots[misses]] = entries[misses] = (2 * new_keys + is_valid)[inverse]
        return entries & 1 == 1

    def _encode_to_themselves(self, pairs: list[tuple[int, int]]) -> list[bool]:
        pair_texts = [
            _SENTINEL + self._spelling.get(first, "") + self._spelling[second]
            for first, second in pairs
        ]
        sentinel_ids, *encoded = self._model.encode(
            [_SENTINEL, *pair_texts], num_threads=1
        )
        return [
            ids[len(sentinel_ids) :] == [n for n in pair if n != self._start]
            for ids, pair in zip(encoded, pairs)
        ]


def _utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    return np.searchsorted(_UTF8_STEPS, code_points, side="right") + 1


def _encode_texts(counter: PrefixCounter, texts: pa.Array) -> list:
    return [counter.token_ids(texts.to_pylist())]


def _count_tokens(
    counter: PrefixCounter, budgets: Sequence[int], texts: pa.Array
) -> list:
    prefix_counts = counter.prefix_tokens(texts.to_pylist())
    chars_within = [
        [len(counts) - 1 - int(np.argmax(counts[::-1] <= budget)) for budget in budgets]
        for counts in prefix_counts
    ]
    return [[int(counts[-1]) for counts in prefix_counts], chars_within, prefix_counts]
