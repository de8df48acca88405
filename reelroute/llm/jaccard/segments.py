"""Shingle sets and segment signatures for a partition-based Jaccard similarity join.

Two similar sets differ in at most ``d`` shingles. Hash-partition the shingles into segments and allocate a budget of
``d + 1`` points across the segments of one set, 0, 1 or 2 each. By the pigeonhole principle, some segment has fewer
differences than points: it either matches exactly or, if it has two points, matches after deleting one shingle.

The number of segments depends on the size band of the smaller set, so a set is indexed in its own band and, if it
is small enough to match sets there, in the band below.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction

import numpy as np
import pyarrow as pa

from reelroute.llm import arrays
from reelroute.llm.words import Words, lower_non_space

# Using more segments than points lets the allocation skip empty and boilerplate-only segments.
_SEGMENTS_PER_POINT = 1.25
_BAND_RATIO = 2


class SegmentScheme:
    """Shingle width, Jaccard threshold and the size bands derived from the threshold."""

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie above 0 and at most at 1"
            )
        self.width = shingle_words
        self.numerator, self.denominator = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._largest = [8]
        while self._largest[-1] < 2**31:
            self._largest.append(
                max(
                    self._largest[-1] * _BAND_RATIO,
                    self._largest_partner(self._largest[-1]),
                )
            )

    def bands(self, size: int) -> list[tuple[int, int, int]]:
        """Return ``(band, n_segments, points)`` for each band in which a set of this size is indexed."""
        min_match_size = -(-size * self.numerator // self.denominator)
        parts = []
        for band in range(
            bisect_left(self._largest, min_match_size),
            bisect_left(self._largest, size) + 1,
        ):
            band_max = self._largest[band]
            n_segments = math.ceil(
                _SEGMENTS_PER_POINT
                * self._points(band_max, self._largest_partner(band_max))
            )
            parts.append(
                (
                    band,
                    n_segments,
                    self._points(
                        size,
                        self._largest_partner(size) if size <= band_max else band_max,
                    ),
                )
            )
        return parts if size else []

    def shingle_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle sets as collision-free integer IDs, with per-text offsets."""
        words = Words(texts, lower_non_space)
        padded, starts, offsets = self._windows(words, words.ids + 1)
        return _sort_and_deduplicate(
            arrays.window_ids(padded, starts, self.width), offsets
        )

    def shingle_hashes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle sets as sorted hashes, with per-text offsets."""
        words = Words(texts, lower_non_space)
        padded, starts, offsets = self._windows(words, words.hashes())
        return _sort_and_deduplicate(
            arrays.hash64(arrays.window_hashes(padded, self.width)[starts]), offsets
        )

    def _windows(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pad short texts to one shingle and return the padded ``values``, shingle starts and per-text offsets."""
        padding = np.where(
            words.counts > 0, np.maximum(self.width - words.counts, 0), 0
        )
        padded = (
            np.insert(values, np.repeat(words.bounds[1:], padding), 0)
            if padding.any()
            else values
        )
        lengths = words.counts + padding
        n_shingles = np.maximum(lengths - self.width + 1, 0)
        return (
            padded,
            arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], n_shingles),
            arrays.lengths_to_offsets(n_shingles),
        )

    def _largest_partner(self, size: int) -> int:
        return size * self.denominator // self.numerator

    def _points(self, size: int, other_size: int) -> int:
        """Return the maximum symmetric difference between similar sets of these sizes, plus one."""
        return (size + other_size) * (self.denominator - self.numerator) // (
            self.denominator + self.numerator
        ) + 1


class Segments:
    """Segments and their signatures for a batch of texts. A part is one (set, band) pair.

    A segment's signature is the sum of its shingle hashes and a salt derived from its band and index, so deleting a
    shingle is a subtraction. Signature collisions can add candidates but never lose a match.
    """

    def __init__(self, scheme: SegmentScheme, texts: pa.Array):
        hashes, offsets = scheme.shingle_hashes(texts.to_pylist())
        self.sizes = np.diff(offsets)
        parts = [
            (text_idx, *part)
            for text_idx, size in enumerate(self.sizes.tolist())
            for part in scheme.bands(size)
        ]
        self.text, self.band, self.n_segments, self.points = (
            np.array(parts, np.int64).reshape(-1, 4).T
        )

        part_sizes = self.sizes[self.text]
        self.part_bounds = arrays.lengths_to_offsets(self.n_segments)
        self.shingles = hashes[arrays.concat_ranges(offsets[self.text], part_sizes)]
        buckets = (self.shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            self.n_segments, part_sizes
        ) >> 31
        self.segment_of = buckets + np.repeat(self.part_bounds[:-1], part_sizes)
        self.fills = np.bincount(self.segment_of, minlength=self.part_bounds[-1])
        self.places = arrays.concat_ranges(0, self.n_segments)
        salts = arrays.hash64(
            (np.repeat(self.band, self.n_segments) << 40) + self.places
        )
        self.signatures = salts + arrays.group_sums(
            self.shingles, arrays.lengths_to_offsets(self.fills)
        )


SUMMARY_SCHEMA = (
    "n_shingles bigint, parts array<struct<points: bigint, signatures: array<bigint>>>"
)
POSTINGS_SCHEMA = (
    "set_id bigint, band int, spare int, segment int, whole boolean, signature bigint"
)


def summary(scheme: SegmentScheme, texts: pa.Array) -> list:
    """Return each text's set size, plus the points and non-empty segment signatures of each of its parts."""
    segments = Segments(scheme, texts)
    non_empty = segments.fills > 0
    signatures = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(non_empty)[segments.part_bounds],
        segments.signatures[non_empty].view(np.int64),
    )
    parts = pa.StructArray.from_arrays(
        [pa.array(segments.points), signatures], ["points", "signatures"]
    )
    return [
        segments.sizes,
        pa.ListArray.from_arrays(
            np.searchsorted(segments.text, np.arange(len(texts) + 1)), parts
        ),
    ]


def entries(scheme: SegmentScheme, sets: pa.RecordBatch) -> list:
    """Build inverted index postings for a batch of sets: one per whole segment and one per single-shingle deletion.

    ``spare`` is the unused capacity of the posting's part: two points per segment, minus the points it requires.
    """
    segments = Segments(scheme, sets["text"])
    n_whole = len(segments.signatures)
    segment_ids = np.concatenate([np.arange(n_whole), segments.segment_of])
    signatures = segments.signatures[segment_ids]
    signatures[n_whole:] -= segments.shingles
    part_ids = arrays.offsets_to_group_ids(segments.part_bounds)[segment_ids]
    return [
        sets["set_id"].to_numpy()[segments.text][part_ids],
        segments.band.astype(np.int32)[part_ids],
        (2 * segments.n_segments - segments.points).astype(np.int32)[part_ids],
        segments.places.astype(np.int32)[segment_ids],
        np.arange(len(segment_ids)) < n_whole,
        signatures.view(np.int64),
    ]


def _sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group in place and return its distinct values, with updated offsets."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
