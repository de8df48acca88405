"""Word tokenisation for batches of texts.

Each tokenisation scheme is a function that maps a character to its normalised form, or to a space if it is a delimiter.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from itertools import pairwise

import numpy as np

from reelroute.llm import arrays

WHITE_SPACE = " \t\n\v\f\r"


def non_space(char: str) -> str:
    """Treat ASCII whitespace as a delimiter."""
    return " " if char in WHITE_SPACE else char


def lower_non_space(char: str) -> str:
    """Lowercase ASCII letters and treat ASCII whitespace as a delimiter."""
    return non_space(char.lower()) if char.isascii() else char


def lower_alphanumeric(char: str) -> str:
    """Lowercase ASCII letters and treat non-alphanumeric ASCII characters as delimiters."""
    if not char.isascii():
        return char
    return char.lower() if char.isalnum() else " "


def lower_letter(char: str) -> str:
    """Lowercase Unicode letters, keep combining marks, and treat all other characters as delimiters."""
    return char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "


class Words:
    """The words of a batch of texts, in order. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``ids`` holds each word's vocabulary index. The vocabulary is stored as code points in ``letters``, with offsets in
    ``letter_bounds``.
    """

    def __init__(self, texts: list[str], normalize_char: Callable[[str], str]):
        code_points = arrays.code_points(f" {' '.join(texts)} ")
        char_map = np.bincount(code_points).astype(np.uint32)
        unique_code_points = np.flatnonzero(char_map)
        char_map[unique_code_points] = [
            ord(normalize_char(chr(code))) for code in unique_code_points.tolist()
        ]
        code_points = char_map[code_points]

        is_word_char = code_points != ord(" ")
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._text_starts = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.ids, self.letters, self.letter_bounds = arrays.deduplicate_groups(
            code_points[is_word_char], arrays.lengths_to_offsets(self.lengths)
        )

    def vocabulary(self) -> list[str]:
        joined = self.letters.tobytes().decode("utf-32-le")
        return [
            joined[start:end] for start, end in pairwise(self.letter_bounds.tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        positions = arrays.concat_ranges(0, np.diff(self.letter_bounds))
        return arrays.hash64(
            arrays.group_sums(
                arrays.hash64((positions << 21) + self.letters), self.letter_bounds
            )
        )[self.ids]

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of every sliding window of ``width`` words within a text, and each text's window offsets."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(
            self.bounds[:-1], n_windows
        ), arrays.lengths_to_offsets(n_windows)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word at ``positions``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def span(self, text_index: int, first: int, last: int) -> tuple[int, int]:
        """Return the start and end character offsets of words ``first`` to ``last`` (inclusive) within their text."""
        text_start = self._text_starts[text_index]
        return int(self._starts[first] - text_start), int(
            self._starts[last] + self.lengths[last] - text_start
        )
