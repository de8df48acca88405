"""Apply a packing plan to tokenized documents to build padded training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from reelroute.operators.joins import join_lookup
from reelroute.operators.ranking import number_rows
from reelroute.workspace import measured_checkpoint, new_work_folder

_PIECE_COLUMNS = ("doc_id", "token_start", "n_tokens")
_PLACEMENT_COLUMNS = ("sequence_id", "sequence_offset", "sequence_length")


def fill_sequences(plan: DataFrame, docs: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build one row per sequence in a ``plan`` produced by :func:`.packing.pack_documents`.

    ``docs`` provides ``doc_id`` and ``token_ids``; other columns are ignored. The result contains ``sequence_id`` and
    ``token_ids``, padded to the sequence length with ``pad_id``. The ``doc_ids``, ``token_starts`` and
    ``piece_lengths`` arrays describe the sequence's pieces in order, for building an attention mask.

    Every token is placed exactly once, even with null or duplicate document IDs. Rows with null or empty ``token_ids``
    are skipped. Raises ``ValueError`` if the plan does not match the documents or their token counts.
    """
    placements = plan.dropna(subset="sequence_id").select(
        struct(*_PIECE_COLUMNS).alias("piece"), *_PLACEMENT_COLUMNS
    )
    placements = measured_checkpoint(placements, longest=F.max("piece.n_tokens"))
    pieces = _materialize_pieces(docs, placements.totals["longest"] or 1)

    # Pieces with the same ID, start and length are interchangeable, so match them to placements by row number.
    ranked_placements = number_rows(
        placements.frame, ["piece"], _PLACEMENT_COLUMNS, "nth"
    )
    ranked_pieces = number_rows(
        pieces.drop("token_ids"), ["piece"], ["piece_no"], "nth"
    )
    assignments = measured_checkpoint(
        ranked_placements.join(ranked_pieces, ["piece", "nth"], "full").select(
            "piece_no", *_PLACEMENT_COLUMNS
        ),
        n_unmatched=count_if(isnull("piece_no") | isnull("sequence_id")),
    )
    if assignments.totals["n_unmatched"]:
        raise ValueError(
            f"The plan and the documents differ in {assignments.totals['n_unmatched']} pieces"
        )

    # The collected list is bounded because each group holds at most one sequence's worth of tokens.
    sorted_pieces = sort_array(
        collect_list(struct("sequence_offset", "piece.*", "token_ids"))
    )
    by_sequence = join_lookup(pieces, assignments, ["piece_no"]).groupBy(
        "sequence_id", "sequence_length"
    )
    tokens = flatten("parts.token_ids")
    padding = array_repeat(lit(pad_id), col("sequence_length") - size(tokens))
    return by_sequence.agg(sorted_pieces.alias("parts")).select(
        "sequence_id",
        concat(tokens, padding).alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.token_start").alias("token_starts"),
        col("parts.n_tokens").alias("piece_lengths"),
    )


def _materialize_pieces(docs: DataFrame, max_length: int) -> DataFrame:
    """Split documents into ``(piece, token_ids, piece_no)`` rows of at most ``max_length`` tokens.

    Writing to Parquet makes ``piece_no`` stable and allows it to be read without scanning the tokens.
    """
    starts = sequence(lit(0), size("token_ids") - 1, lit(max_length))
    chunks = transform(
        starts,
        lambda i: struct(
            i.alias("at"), F.slice("token_ids", i + 1, max_length).alias("ids")
        ),
    )
    start = col("at").cast("long")
    length = size("ids").cast("long")
    pieces = (
        docs.filter(size("token_ids") > 0)
        .select("doc_id", inline(chunks))
        .select(
            struct(
                "doc_id", start.alias("token_start"), length.alias("n_tokens")
            ).alias("piece"),
            col("ids").alias("token_ids"),
            monotonically_increasing_id().alias("piece_no"),
        )
    )
    folder = new_work_folder(docs.sparkSession, "pieces")
    pieces.write.parquet(folder)
    return docs.sparkSession.read.schema(pieces.schema).parquet(folder)
