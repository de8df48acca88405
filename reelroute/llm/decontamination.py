"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set. Each task slides a window over its documents, verifies every
hash match word by word, and reports the matched spans. A benchmark too large for one broadcast is split into shards,
with one scan per shard. Only the matches are materialized between scans and joined back.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from reelroute.llm import arrays, spans
from reelroute.llm.batches import map_texts
from reelroute.llm.columns import (
    text_digest,
    temp_column_name,
    stash_row,
    sanitize_text,
    with_struct_fields,
    with_lookup,
)
from reelroute.llm.words import Words, lower_alphanumeric
from reelroute.workspace import ScratchSpace, checkpoint, measured_checkpoint

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCHES_SCHEMA = (
    f"n_words bigint, words {_SPANS_TYPE}, chars {_SPANS_TYPE}, items array<string>"
)
# Window hashes are first checked against a prefilter table with this many slots per benchmark window.
_SLOTS_PER_WINDOW = 8


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = 13,
    min_hit_percent: int = 5,
    broadcast_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add the columns ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is an n-gram of ``window_words`` words from an item, or the whole item
    if it is shorter. A document word is a hit if a matching window covers it. A document is contaminated if it has at
    least one hit and at least ``min_hit_percent`` percent of its words are hits. ``item_ids`` lists the distinct ids
    of the matched items as sorted strings.

    Null and empty texts have no words, in both inputs. An item with a null id produces hits but is omitted from
    ``item_ids``. A benchmark whose measured size exceeds ``broadcast_bytes`` is broadcast in shards, with one scan of
    the texts per shard; spans can overlap only in that case. A shard uses about ten times its size in task memory.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items = measured_checkpoint(items.distinct())
    n_shards = max(1, math.ceil(items.n_bytes / broadcast_bytes))
    shards = (
        items.frame.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == i)
        for i in range(n_shards)
    )
    indexes = (
        docs.sparkSession.sparkContext.broadcast(
            _build_index(shard.toArrow(), window_words)
        )
        for shard in shards
    )
    match_cols = [temp_column_name()]
    if n_shards > 1:
        match_cols.append(temp_column_name())
        prior_matches = _find_matches_by_digest(
            docs.select(sanitize_text(text).alias("text")),
            islice(indexes, n_shards - 1),
        )
        docs = with_lookup(
            docs, text_digest(text), prior_matches.toDF("digest", match_cols[1])
        )
    docs = with_struct_fields(
        docs,
        struct(_find_matches(sanitize_text(text), next(indexes)).alias(match_cols[0])),
    )

    def concat_matches(field: str) -> Column:
        last_shard, *prior_shards = (col(name)[field] for name in match_cols)
        return concat(
            last_shard, *(coalesce(matches, array()) for matches in prior_shards)
        )

    n_words = col(match_cols[0])["n_words"]
    n_hit = spans.covered_length(concat_matches("words")).cast("long")
    result_cols = {
        "n_words": n_words,
        "n_hit": n_hit,
        "hit_spans": array_sort(concat_matches("chars")),
        "item_ids": array_sort(array_distinct(array_compact(concat_matches("items")))),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
    }
    return docs.withColumns(result_cols).drop(*match_cols)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    remove: str = "documents",
    **options,
) -> DataFrame:
    """Filter out contaminated ``documents`` or strip matched ``spans`` from every text, depending on ``remove``."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"Either documents or spans are removed, not {remove!r}")
    annotated = with_contamination(stash_row(docs, text), benchmark, text, **options)
    if remove == "documents":
        return annotated.filter(~col("contaminated")).select("row.*")
    cleaned_text = spans.replace_spans(
        col(text), col("hit_spans"), lambda span: lit("")
    )
    return annotated.withColumn("row", col("row").withField(text, cleaned_text)).select(
        "row.*"
    )


def _find_matches(text: Column, index: Broadcast) -> Column:
    return map_texts(text, _MATCHES_SCHEMA, partial(_scan, index))


def _find_matches_by_digest(
    texts: DataFrame, indexes: Iterable[Broadcast]
) -> DataFrame:
    """Return ``(digest, findings)`` for each distinct text that matches any index, using one index at a time."""
    fields = ("words", "chars", "items")
    with ScratchSpace(texts.sparkSession) as scratch:
        match_dfs = []
        for index in indexes:
            matches = with_struct_fields(
                texts, _find_matches(col("text"), index)
            ).filter(size("words") > 0)
            matches = matches.select(text_digest("text").alias("digest"), *fields)
            match_dfs.append(scratch.store(matches.dropDuplicates(["digest"])))
            index.destroy()
        # Each text has at most one row per index, regardless of how many duplicates it has.
        merged = struct(
            *(flatten(collect_list(field)).alias(field) for field in fields)
        )
        return checkpoint(
            reduce(DataFrame.union, match_dfs)
            .groupBy("digest")
            .agg(merged.alias("findings"))
        )


def _build_index(items: pa.Table, window_words: int) -> dict:
    """Index the benchmark as plain arrays: its word ids and, for each width, the distinct windows sorted by hash."""
    words = Words(items["text"].to_pylist(), lower_alphanumeric)
    word_hashes = words.hashes()
    widths = np.minimum(words.counts, window_words)
    tables = {}
    for width in np.unique(widths[widths > 0]).tolist():
        starts, offsets = words.window_starts(width)
        starts = starts[(widths == width)[arrays.offsets_to_group_ids(offsets)]]
        hashes = arrays.window_hashes(word_hashes, width)[starts]
        window_ids = arrays.window_ids(words.ids, starts, width)
        order = np.lexsort((window_ids, hashes))
        group_starts = np.flatnonzero(np.diff(window_ids[order], prepend=-1))
        occupied = np.zeros(
            2 ** (_SLOTS_PER_WINDOW * len(group_starts)).bit_length(), bool
        )
        occupied[hashes & np.uint64(len(occupied) - 1)] = True
        tables[width] = {
            "occupied": occupied,
            "hashes": hashes[order[group_starts]],
            "starts": starts[order[group_starts]],
            "items": words.text_at(starts[order]).astype(np.int32),
            "item_bounds": np.append(group_starts, len(order)),
        }
    vocabulary = {word: word_id for word_id, word in enumerate(words.vocabulary())}
    return {
        "vocabulary": vocabulary,
        "ids": words.ids,
        "item_ids": items["item_id"].to_pylist(),
        "tables": tables,
    }


def _find_hash_matches(
    words: Words, word_hashes: np.ndarray, width: int, table: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (word position, benchmark window) pairs with equal window hashes, as two parallel arrays."""
    hashes = arrays.window_hashes(word_hashes, width)
    starts = np.flatnonzero(
        table["occupied"][hashes.view(np.int64) & (len(table["occupied"]) - 1)]
    )
    starts = starts[starts + width <= words.bounds[words.text_at(starts) + 1]]
    left, right = (
        np.searchsorted(table["hashes"], hashes[starts], side)
        for side in ("left", "right")
    )
    return np.repeat(starts, right - left), arrays.concat_ranges(left, right - left)


def _scan(shared_index: Broadcast, texts: pa.Array) -> list:
    index = shared_index.value
    words = Words(texts.to_pylist(), lower_alphanumeric)
    word_hashes = words.hashes()
    word_id_map = np.array(
        [index["vocabulary"].get(word, -1) for word in words.vocabulary()], np.int32
    )
    hit_mask = np.zeros(len(words.ids), bool)
    matched_items = [set() for _ in range(len(texts))]
    for width, table in index["tables"].items():
        starts, windows = _find_hash_matches(words, word_hashes, width, table)
        for offset in range(width):
            is_match = (
                word_id_map[words.ids[starts + offset]]
                == index["ids"][table["starts"][windows] + offset]
            )
            starts = starts[is_match]
            windows = windows[is_match]
        for offset in range(width):
            hit_mask[starts + offset] = True
        for text_idx, window in set(
            zip(words.text_at(starts).tolist(), windows.tolist())
        ):
            start, end = table["item_bounds"][window : window + 2]
            matched_items[text_idx].update(table["items"][start:end].tolist())

    word_spans, char_spans = ([[] for _ in range(len(texts))] for _ in range(2))
    for text_idx in (i for i, items in enumerate(matched_items) if items):
        base, end = words.bounds[text_idx : text_idx + 2]
        runs = (
            np.flatnonzero(np.diff(hit_mask[base:end], prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        word_spans[text_idx] = [tuple(run) for run in runs]
        char_spans[text_idx] = [
            words.span(text_idx, base + start, base + stop - 1) for start, stop in runs
        ]
    return [
        words.counts,
        word_spans,
        char_spans,
        [[index["item_ids"][i] for i in items] for items in matched_items],
    ]
