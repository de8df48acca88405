"""Build candidate groups of potentially similar sets from their signatures, without enumerating pairs.

Every set allocates its own probe budget (``points``), so a similar pair is found from both sides. A set that can
allocate its entire budget to signatures unique to it therefore has no match, and is also pruned from the index.

Posting lists are counted rather than collected, with partial aggregation before the shuffle. The results are
materialized and joined back using plain joins, so that Spark can split skewed keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from reelroute.llm.batches import ARROW_BATCH_CONF, map_text_batches
from reelroute.llm.jaccard import segments
from reelroute.session import using_settings
from reelroute.workspace import ScratchSpace

_POSTING_KEYS = ["signature", "whole"]


def find_candidate_rows(summaries: DataFrame) -> DataFrame:
    """Return the ``row_no`` of each row with fewer unshared segments than its probe budget in at least one band.

    All other rows can meet their budget at zero cost with one probe per unshared segment. They make up most of a
    corpus, and pruning them here keeps them out of the much larger deletion index.
    """
    parts = summaries.select(
        "row_no", posexplode("parts").alias("place", "part")
    ).select((2 * col("row_no") + col("place")).alias("part_no"), "part.*")
    unshared = (
        parts.select("part_no", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(count("*").alias("n"), F.min("part_no").alias("part_no"))
        .filter(col("n") == 1)
        .select("part_no", "n")
    )
    surplus = (
        unshared.union(parts.select("part_no", -col("points")))
        .groupBy("part_no")
        .agg(F.sum("n").alias("n"))
    )
    return surplus.filter(col("n") < 0).select(shiftright("part_no", 1).alias("row_no"))


def build_candidate_groups(
    sets: DataFrame, scheme: segments.SegmentScheme, output_scratch: ScratchSpace
) -> DataFrame:
    """Return ``(leader, set_id, probes)`` for ``sets`` of ``(set_id, text)``, materialized in ``output_scratch``.

    Any two similar sets share a candidate group in which at least one of them probes. The head of a probed posting
    list is its most central set, the one that overlaps most with others. Each head's leader is the most central head
    among the lists it probes, and lists whose heads have the same leader are merged into one group. A cluster of near
    duplicates, with a posting list for every segment and every common edit, thus collapses into a few groups.
    """
    postings = map_text_batches(
        sets.select("set_id", "text"),
        segments.POSTINGS_SCHEMA,
        partial(segments.entries, scheme),
    )
    with ScratchSpace(sets.sparkSession) as scratch, using_settings(
        sets.sparkSession, ARROW_BATCH_CONF
    ):
        counts = postings.groupBy("signature").agg(
            count_if("whole").alias("n_whole"),
            count_if(~col("whole")).alias("n_deleted"),
        )
        shared = scratch.store(
            counts.filter(
                (col("n_whole") > 0) & (col("n_whole") + col("n_deleted") > 1)
            )
        )
        allocations = scratch.store(
            _allocate_probes(scratch.store(postings.join(shared, "signature")))
        )
        any_probes = bool_or("probes").alias("probes")
        max_centrality = F.max("centrality").alias("centrality")
        heads = allocations.groupBy(*_POSTING_KEYS).agg(
            max_by("set_id", "centrality").alias("head"), max_centrality, any_probes
        )
        with_heads = allocations.drop("centrality").join(
            scratch.store(heads.filter("probes").drop("probes")), _POSTING_KEYS
        )
        head_members = scratch.store(
            with_heads.groupBy("head", "set_id").agg(max_centrality, any_probes)
        )

        heads_by_set = head_members.filter(
            col("probes") | (col("head") == col("set_id"))
        ).groupBy("set_id")
        leaders = scratch.store(
            heads_by_set.agg(max_by("head", "centrality")).toDF("head", "leader")
        )
        members = head_members.join(leaders, "head").select(
            "leader", "set_id", "probes"
        )
        members = members.union(leaders.select("leader", "leader", lit(False)))
        return output_scratch.store(members.groupBy("leader", "set_id").agg(any_probes))


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Return ``(signature, whole, set_id, centrality, probes)`` for the posting lists each set belongs to or probes.

    A segment's first probe looks up identical segments. Its second looks up segments with one shingle added or
    removed. A probe's cost is the total length of those posting lists; the second depends on the first, so it never
    costs less. Each (set, band) skips its ``spare`` most expensive probes. ``postings`` contains only shared
    signatures, since all others have zero cost.
    """
    whole = col("whole")
    n_whole = col("n_whole")
    n_deleted = col("n_deleted")
    band_window = Window.partitionBy("set_id", "band")
    segment_window = Window.partitionBy("set_id", "band", "segment")
    n_exact = when(whole, n_whole - 1).otherwise(0)
    n_near = when(whole, n_deleted).otherwise(n_whole)
    with_costs = postings.repartition("set_id").withColumns(
        {
            "first_cost": F.sum(n_exact).over(segment_window),
            "second_cost": F.sum(n_near).over(segment_window),
        }
    )

    def build_probe(
        number: int, cost: Column, target: Column, n_matches: Column
    ) -> Column:
        return struct(
            lit(number).alias("point"),
            cost.alias("cost"),
            target.alias("target"),
            n_matches.alias("n"),
        )

    exact_probe = build_probe(1, col("first_cost"), whole, n_exact)
    near_probe = build_probe(2, greatest("first_cost", "second_cost"), ~whole, n_near)
    cost_rank = dense_rank().over(
        band_window.orderBy(desc("cost"), desc("segment"), desc("point"))
    )
    # The fractional part is a hash of the set id, which breaks ties consistently across posting lists.
    centrality = (
        F.sum(n_exact).over(band_window) + pmod(xxhash64("set_id"), lit(2**20)) / 2**20
    )
    allocations = (
        with_costs.select("*", inline(array(exact_probe, near_probe)))
        .filter(col("cost") > 0)
        .withColumn("spent", (cost_rank > col("spare")) & (col("n") > 0))
        .withColumns(
            {
                "centrality": centrality,
                "has_partner": bool_or("spent").over(band_window),
            }
        )
        .filter("has_partner")
    )
    is_probe = col("probes")
    return (
        allocations.withColumn("probes", explode(lit([True, False])))
        .filter(when(is_probe, col("spent")).otherwise(col("point") == 2))
        .withColumn("whole", when(is_probe, col("target")).otherwise(whole))
        .select(*_POSTING_KEYS, "set_id", "centrality", "probes")
    )
