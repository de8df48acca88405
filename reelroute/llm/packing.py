"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

Pieces are packed longest first, each into the open sequence with the least remaining capacity that fits it. If none
fits, a new sequence is opened at the sufficient length with the lowest cost per token. Finally, each sequence is shrunk
to the cheapest length that holds its contents. Only lengths are shuffled; :mod:`.sequences` then fills in the tokens.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelroute.llm import arrays
from reelroute.workspace import measured_checkpoint

# Duplicate rows are shuffled as bundles (one row plus a count). A shard fits this many maximum-size bundles.
_BUNDLES_PER_SHARD = 64


def sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 64,
    attention_length: float = 49152,
) -> dict[int, float]:
    """Return the cost, in tokens, of training on one sequence of each length.

    Every sequence has a fixed ``overhead``, and attention doubles the cost of a token at ``attention_length``.
    """
    return {
        length: overhead + length + length**2 / attention_length for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes`` in order, returning each item's sequence ID and offset, and each sequence's final length.

    Ties on remaining capacity go to the earlier sequence, and ties on cost to the shorter length.
    """
    by_token_cost = sorted(costs, key=lambda length: (costs[length] / length, length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins: list[tuple[int, int]] = []
    sequence_ids, offsets, used_tokens = [], [], []
    for size in sizes:
        bin_idx = bisect_left(open_bins, (size, 0))
        if bin_idx < len(open_bins):
            capacity, sequence_id = open_bins.pop(bin_idx)
        else:
            capacity = next(length for length in by_token_cost if length >= size)
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if capacity > size:
            insort(open_bins, (capacity - size, sequence_id))
    return (
        sequence_ids,
        offsets,
        [next(length for length in by_cost if length >= used) for used in used_tokens],
    )


def pack_documents(
    docs: DataFrame, costs: Mapping[int, float] | None = None, shard_pieces: int = 8192
) -> DataFrame:
    """Build a packing plan from rows of ``doc_id`` and ``n_tokens``. ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``doc_id``, ``copy_no``, ``token_start`` and ``n_tokens`` identify the source tokens, and
    ``sequence_id``, ``sequence_offset`` and ``sequence_length`` their destination. Only documents over the maximum
    length are split. Every token is packed exactly once: duplicate rows are kept and distinguished by ``copy_no``, and
    null IDs are treated like any other. A document with a null or zero count gets one row with 0 tokens and no sequence.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, each packed by one task, so the plan does not
    depend on how the input is partitioned.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("Packing needs sequence lengths of at least 1")
    max_length = max(costs)
    bundle_size = max(1, shard_pieces // _BUNDLES_PER_SHARD)
    n_tokens = col("n_tokens")
    copy_count = col("count")
    token_start = col("token_start")
    last_token = greatest(n_tokens - 1, lit(0))
    doc_counts = docs.groupBy(
        "doc_id", greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens")
    ).count()
    doc_counts = measured_checkpoint(
        doc_counts, n_pieces=F.sum(copy_count * (floor(last_token / max_length) + 1))
    )
    n_shards = max(1, math.ceil((doc_counts.totals["n_pieces"] or 0) / shard_pieces))
    pieces = (
        doc_counts.frame.withColumn(
            "copy_no", explode(sequence(lit(0), copy_count - 1, lit(bundle_size)))
        )
        .withColumn(
            "token_start", explode(sequence(lit(0), last_token, lit(max_length)))
        )
        .select(
            "doc_id",
            "copy_no",
            "token_start",
            least(n_tokens - token_start, lit(max_length)).alias("n_tokens"),
            least(copy_count - col("copy_no"), lit(bundle_size)).alias("copies"),
            pmod(
                xxhash64("doc_id", "n_tokens", "copy_no", "token_start"), lit(n_shards)
            ).alias("shard"),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in shard.column_names[:3]),
            ]
        )
        n_copies = shard["copies"].to_numpy()
        expanded = shard.take(np.repeat(np.arange(len(shard)), n_copies))
        sizes = expanded["n_tokens"].to_numpy()
        local_ids, offsets, lengths = pack_best_fit(sizes[sizes > 0].tolist(), costs)
        shard_id = shard["shard"][0].as_py()
        null_padding = [None] * int((sizes == 0).sum())
        return pa.table(
            {
                "doc_id": expanded["doc_id"],
                "copy_no": arrays.concat_ranges(shard["copy_no"].to_numpy(), n_copies),
                "token_start": expanded["token_start"],
                "n_tokens": sizes,
                "sequence_id": pa.array(
                    [shard_id + n_shards * local_id for local_id in local_ids]
                    + null_padding,
                    pa.int64(),
                ),
                "sequence_offset": pa.array(offsets + null_padding, pa.int32()),
                "sequence_length": pa.array(
                    [lengths[local_id] for local_id in local_ids] + null_padding,
                    pa.int32(),
                ),
            }
        )

    schema = (
        f"doc_id {pieces.schema[0].dataType.simpleString()}, copy_no bigint, token_start bigint, n_tokens bigint, "
        "sequence_id bigint, sequence_offset int, sequence_length int"
    )
    return pieces.groupBy("shard").applyInArrow(pack_shard, schema)
