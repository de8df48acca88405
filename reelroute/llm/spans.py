"""Column expressions for text spans, represented as arrays of structs with ``start`` and ``end`` fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_sort,
    concat,
    decode,
    element_at,
    encode,
    exists,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from reelroute.llm.columns import let

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point) so :func:`slice_fixed_width` can index it in constant time."""
    return encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the code points in ``[start, end)`` from text encoded by :func:`encode_fixed_width`."""
    # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
    return decode(
        concat(
            lit(_BYTE_ORDER_MARK), substr(encoded, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return an initial 0 followed by the cumulative results of applying ``combine`` over an integer array.

    Each append copies the array, so long arrays are processed in blocks.
    """

    def scan_block(results: Column, block: Column) -> Column:
        initial = array(element_at(results, -1))
        scanned = aggregate(
            block,
            initial,
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )
        return concat(results, F.slice(scanned, 2, size(block)))

    def scan_in_blocks(items: Column) -> Column:
        block_size = sqrt(size(items)).cast("int") + 16
        starts = sequence(lit(1), size(items) + 1, block_size)
        return aggregate(
            starts,
            array(lit(0)),
            lambda acc, i: scan_block(acc, F.slice(items, i, block_size)),
        )

    return let(values, scan_in_blocks)


def regexp_spans(
    text: Column, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return the spans of leftmost, non-overlapping matches of ``pattern``, excluding those that fail ``is_valid``."""

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["length"]
        )
        ends = F.slice(
            prefix_scan(deltas, lambda acc, delta: acc + delta), 2, size(matches)
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: when(
                match["valid"],
                struct((end - match["length"]).alias("start"), end.alias("end")),
            ),
        )
        return when(
            exists(matches, lambda match: match["valid"]), array_compact(spans)
        ).otherwise(array())

    raw_matches = regexp_extract_all(text, lit(pattern), 0)
    match_info = transform(
        raw_matches,
        lambda m: struct(F.length(m).alias("length"), is_valid(m).alias("valid")),
    )
    return let(match_info, compute_spans)


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc[1], span["end"])
        return array(acc[0] + max_end - greatest(acc[1], span["start"]), max_end)

    return aggregate(_sort_by_start(spans), lit([0, 0]), merge_span)[0]


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``replacement(span)``. Overlapping spans are merged and use the first span's replacement.

    Text without spans is unchanged. Otherwise, invalid UTF-8 bytes become U+FFFD, consistent with the span offsets.
    """

    def rebuild_text(encoded: Column, sorted_spans: Column, max_ends: Column) -> Column:
        length = shiftright(octet_length(encoded), 2)
        parts = zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: when(
                span.isNull(), slice_fixed_width(encoded, max_end, length)
            ).when(
                span["start"] >= max_end,
                concat(
                    slice_fixed_width(encoded, max_end, span["start"]),
                    replacement(span),
                ),
            ),
        )
        return array_join(parts, "")

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            encode_fixed_width(make_valid_utf8(text)),
            lambda encoded: rebuild_text(encoded, sorted_spans, max_ends),
        )

    return when(
        size(spans) > 0, let(_sort_by_start(spans), replace_sorted_spans)
    ).otherwise(text)


def kind_tag(span: Column) -> Column:
    """Build a placeholder such as ``[EMAIL]`` from the span's ``kind`` field."""
    return concat(lit("["), upper(span["kind"]), lit("]"))


def _sort_by_start(spans: Column) -> Column:
    return array_sort(spans, lambda left, right: left["start"] - right["start"])
