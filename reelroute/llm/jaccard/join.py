"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its distinct n-grams of
``shingle_words`` words, or the whole word sequence if it is shorter. A null text or one without words has an empty
set and matches nothing, not even its exact duplicates. Two sets match, forming an edge in the similarity graph, if
their similarity is greater than or equal to ``threshold``. Identical texts are compared once, regardless of their ids.

The operators require ``doc_id`` and the text column, and ignore all others. They are evaluated eagerly.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from reelroute.llm.batches import ARROW_BATCH_CONF, map_texts
from reelroute.llm.columns import text_digest, stash_row, sanitize_text
from reelroute.llm.components import connected_components
from reelroute.llm.jaccard import candidates, segments, verify
from reelroute.operators.joins import join_lookup
from reelroute.session import using_settings
from reelroute.workspace import ScratchSpace, checkpoint

# Exceeds the floating-point rounding error of a similarity score.
_ROUNDING_TOLERANCE = 1e-9


def similarity_groups(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, group_size)`` for every row.

    ``component_id`` is the smallest non-null id in the row's connected component, including its own. ``group_size``
    is the number of rows in that component. Sets already known to be connected are not compared with each other, so
    the cost of a large group of near duplicates is roughly linear in its size.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        search = _SimilaritySearch(docs, text, scratch, **options)
        groups = search.groups().select("digest", "component_id", "group_size")
        return checkpoint(
            join_lookup(search.rows, groups, ["digest"], "left").select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
            )
        )


def similar_pairs(
    docs: DataFrame, text: str = "text", **options
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and a mapping from each row to its canonical exact duplicate.

    The first DataFrame has ``(doc_id, other_id, similarity)``, identifying each text by the smallest id among its
    exact duplicates. The second has ``(doc_id, copy_of, n_links)`` for every row, where ``n_links`` is the number of
    other rows it matches.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        search = _SimilaritySearch(docs, text, scratch, **options)
        matches = search.compare(
            search.members.withColumnRenamed("probes", "active"), "similar"
        )
        edges = matches.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b"), "similarity"
        ).distinct()
        for side in "ab":
            set_metadata = struct("digest", "first_id", "copies").alias(f"set_{side}")
            edges = edges.join(
                search.sets.select(col("set_id").alias(side), set_metadata), side
            )
        edges = scratch.store(edges)
        id_cols = ("set_a.first_id", "set_b.first_id")
        pairs = edges.select(
            least(*id_cols).alias("doc_id"),
            greatest(*id_cols).alias("other_id"),
            "similarity",
        )

        edge_counts = search.sets.select(
            "digest", col("first_id").alias("copy_of"), (col("copies") - 1).alias("n")
        )
        for src, dst in (("set_a", "set_b"), ("set_b", "set_a")):
            edge_counts = edge_counts.union(
                edges.select(f"{src}.digest", f"{src}.first_id", f"{dst}.copies")
            )
        degrees = edge_counts.groupBy("digest", "copy_of").agg(F.sum("n").alias("n"))
        doc_stats = join_lookup(search.rows, degrees, ["digest"], "left").select(
            "doc_id",
            coalesce("copy_of", "doc_id").alias("copy_of"),
            coalesce("n", lit(0)).alias("n_links"),
        )
        return checkpoint(pairs), checkpoint(doc_stats)


def drop_near_duplicates(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Deduplicate ``docs``, keeping a single copy of the row with the smallest id in each connected component."""
    with ScratchSpace(docs.sparkSession) as scratch:
        groups = (
            _SimilaritySearch(docs, text, scratch, **options)
            .groups()
            .select("digest", "component_id", "stays")
        )
        keyed = stash_row(docs, "doc_id", text).select(
            "doc_id", "row", text_digest(text).alias("digest")
        )
        annotated = join_lookup(keyed, groups, ["digest"], "left")
    canonical = annotated.filter(
        col("stays") & col("doc_id").eqNullSafe(col("component_id"))
    )
    singletons = annotated.filter(col("stays").isNull()).select("row")
    return singletons.union(
        canonical.groupBy("digest").agg(any_value("row")).drop("digest")
    ).select("row.*")


class _SimilaritySearch:
    """Materialized intermediate results shared by all operators.

    ``rows`` holds each row's id, digest and set size. ``sets`` has one row per distinct text that may have a near or
    exact duplicate, and ``members`` assigns those sets to candidate groups.
    """

    def __init__(
        self,
        docs: DataFrame,
        text: str,
        scratch: ScratchSpace,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_shingles: int = 2**18,
    ):
        self._scheme = segments.SegmentScheme(shingle_words, threshold)
        self._tile_shingles = tile_shingles
        self._scratch = scratch
        texts = docs.select(
            "doc_id",
            text_digest(text).alias("digest"),
            sanitize_text(text).alias("text"),
        )
        summary = map_texts(
            col("text"),
            segments.SUMMARY_SCHEMA,
            partial(segments.summary, self._scheme),
        )
        summaries = texts.select("doc_id", "digest", summary.alias("summary")).select(
            "doc_id", "digest", "summary.*"
        )
        with ScratchSpace(docs.sparkSession) as prefilter_scratch, using_settings(
            docs.sparkSession, ARROW_BATCH_CONF
        ):
            summaries = prefilter_scratch.store(
                summaries.withColumn("row_no", monotonically_increasing_id())
            )
            self.rows = scratch.store(summaries.drop("parts"))
            candidate_rows = scratch.store(candidates.find_candidate_rows(summaries))

        distinct_sets = self.rows.join(candidate_rows, "row_no", "left_semi").groupBy(
            "digest", "n_shingles"
        )
        distinct_sets = distinct_sets.agg(
            F.min("row_no").alias("set_id"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
        with_text = join_lookup(texts, distinct_sets, ["digest"], fact_count="copies")
        canonical = with_text.filter(col("doc_id").eqNullSafe(col("first_id"))).drop(
            "doc_id"
        )
        self.sets = scratch.store(canonical.dropDuplicates(["set_id"]))
        self.members = candidates.build_candidate_groups(
            self.sets, self._scheme, scratch
        )

    def compare(self, members: DataFrame, keep_mode: verify.KeepMode) -> DataFrame:
        return verify.compare(
            members,
            self.sets,
            self._scheme,
            self._tile_shingles,
            self._scratch,
            keep_mode,
        )

    def groups(self) -> DataFrame:
        """Return ``(digest, component_id, group_size, stays)`` for each text in a component with multiple rows."""
        roots = connected_components(self._connecting_links(), self._scratch).toDF(
            "set_id", "root"
        )
        with_roots = (
            self.sets.drop("text")
            .join(roots, "set_id", "left")
            .withColumn("root", coalesce("root", "set_id"))
        )
        with_roots = self._scratch.store(with_roots)
        component_stats = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"),
            F.sum("copies").alias("group_size"),
            min_by("set_id", struct(isnull("first_id"), "first_id", "digest")).alias(
                "staying"
            ),
        )
        grouped = with_roots.join(
            self._scratch.store(component_stats.filter(col("group_size") > 1)), "root"
        )
        return grouped.withColumn("stays", col("set_id") == col("staying"))

    def _connecting_links(self) -> DataFrame:
        """Return enough edges ``(a, b)`` to preserve the connected components of the full similarity graph.

        Members are first compared with their leader and bucketed into shells by distance, each as wide as the maximum
        distance of a match. The innermost shell is connected through the leader. Jaccard distance satisfies the
        triangle inequality, so any other edge has an outer endpoint in some shell and its other endpoint in the same
        or the next inner shell. Each edge also has a probing endpoint, so only the smaller of the two subsets, outer
        or probing, is compared with the rest.
        """
        is_leader = col("set_id") == col("leader")
        threshold = self._scheme.numerator / self._scheme.denominator
        leader_pairs = self.compare(self.members.withColumn("active", is_leader), "all")
        is_match = col("similarity") >= threshold
        shell_index = floor(
            (1 - col("similarity")) / (1 - threshold + _ROUNDING_TOLERANCE)
        )
        shells = leader_pairs.select(
            "a", "b", when(is_match, 0).otherwise(greatest(shell_index, lit(1)))
        )
        zones = self._scratch.store(
            self.members.join(
                shells.toDF("leader", "set_id", "shell"), ["leader", "set_id"]
            )
            .withColumn("zone", explode(array("shell", col("shell") + 1)))
            .filter(col("zone") > 0)
            .withColumns(
                {
                    "leader": xxhash64("leader", "zone"),
                    "outer": col("zone") == col("shell"),
                }
            )
        )
        counts = zones.groupBy("leader").agg(
            *(count_if(flag).alias(f"n_{flag}") for flag in ("outer", "probes"))
        )
        unresolved = zones.join(
            self._scratch.store(counts.filter(col("n_outer") > 0)), "leader"
        )
        is_active = when(col("n_outer") <= col("n_probes"), col("outer")).otherwise(
            col("probes")
        )
        remaining_edges = self.compare(
            unresolved.withColumn("active", is_active), "spanning"
        )
        return leader_pairs.filter(is_match).union(remaining_edges).drop("similarity")
