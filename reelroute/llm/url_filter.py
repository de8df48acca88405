"""URL filtering: apply explicit rules first, then classify the remaining pages by their host's link graph scores.

Trust propagates from trusted hosts along outgoing links. Distrust propagates backwards from blocked hosts to the
hosts that link to them. Both are personalised PageRank, computed using only joins and sums.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from reelroute.llm.columns import let, sanitize_text, with_struct_fields, with_lookup
from reelroute.operators.joins import join_lookup
from reelroute.workspace import ScratchSpace, checkpoint, measured_checkpoint

# Blocklist keywords, matched against the tokens of a hostname split on dots and hyphens.
BLOCKED_HOST_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_TO_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Captures the host of an anchor's absolute URL, skipping anchors marked nofollow, sponsored or ugc.
_LINKED_HOST = (
    r"""(?i)<a(?![^<>]*\srel\s*=\s*["']?[\w ]*(?:nofollow|sponsored|ugc))(?=\s)[^<>]*?\shref\s*+=\s*+["']?+\s*+"""
    r"""(?:https?:)?//([^/?#\s"'<>]++)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block ``verdict`` for URLs on ``host`` and its subdomains whose path starts with ``path``.

    ASCII letters in the host are lowercased, as they are for URL hosts. The path is case-sensitive.
    """

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}")
        object.__setattr__(self, "host", self.host.translate(_TO_LOWER_ASCII))


def with_url_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and its ``verdict``.

    A URL that is null or lacks ``://`` gets an empty host and path. If no rule matches, ``rule`` and ``verdict`` are
    null. Ties in rule length go to the block rule, then to the rule with the longer host.
    """

    def match_rules(url_parts: Column) -> Column:
        host, path = url_parts[0], url_parts[1]
        matches = [
            when(
                concat(lit("."), host).endswith(f".{rule.host}")
                & path.startswith(rule.path),
                lit([rule.host + rule.path, rule.verdict]),
            )
            for rule in sorted(
                rules,
                key=lambda r: (len(r.host + r.path), r.verdict, len(r.host)),
                reverse=True,
            )
        ]
        best = coalesce(*matches, lit(None).cast("array<string>"))
        return struct(
            host.alias("host"),
            path.alias("path"),
            best[0].alias("rule"),
            best[1].alias("verdict"),
        )

    host, path = (
        regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return with_struct_fields(pages, let(array(_lower_ascii(host), path), match_rules))


def host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(source, target)`` host pairs from the links in ``html``, excluding self-links."""
    targets = array_distinct(
        regexp_extract_all(sanitize_text("html"), lit(_LINKED_HOST), 1)
    )
    return (
        pages.select(col("host").alias("source"), explode(targets).alias("target"))
        .withColumn("target", _lower_ascii(col("target")))
        .filter((col("source") != "") & (col("source") != col("target")))
        .distinct()
    )


def host_seeds(
    pages: DataFrame, links: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Return the seed hosts for propagation as ``(host, trusted)``.

    A host is trusted if rules allow most of its pages. Otherwise it is blocked if rules block most of them, or if
    its name contains one of ``blocked_words``, even if it only appears as a link target.
    """
    rows = pages.select("host", "verdict", lit(1).alias("n")).union(
        links.select("target", lit(None), lit(0))
    )
    hosts = rows.groupBy("host").agg(
        (2 * count_if(col("verdict") == "allow") > F.sum("n")).alias("trusted"),
        (2 * count_if(col("verdict") == "block") > F.sum("n")).alias("blocked"),
    )
    has_blocked_word = exists(
        split("host", "[.-]"), lambda word: word.isin(list(blocked_words))
    )
    return hosts.filter(col("trusted") | col("blocked") | has_blocked_word).select(
        "host", "trusted"
    )


def with_listed_hosts(seeds: DataFrame, listed: DataFrame) -> DataFrame:
    """Upsert ``listed``, a ``(host, trusted)`` table of any size, into ``seeds``.

    A host listed as both trusted and blocked is blocked. Rows missing ``host`` or ``trusted`` are ignored.
    """
    overrides = listed.select(
        _lower_ascii(sanitize_text("host")).alias("host"),
        "trusted",
        lit(False).alias("derived"),
    )
    combined = overrides.filter((col("host") != "") & isnotnull("trusted")).union(
        seeds.withColumn("derived", lit(True))
    )
    return combined.groupBy("host").agg(
        min_by("trusted", struct("derived", "trusted")).alias("trusted")
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``(host, trust, distrust)`` for every host reached from a seed.

    Each seed starts with unit mass. In each iteration, a host retains ``1 - damping`` of its incoming mass and splits
    the rest evenly among its neighbours. Iteration stops when the total residual mass is at most ``tolerance``. This
    bounds the error for every host, even if all residual mass would have gone to a single host.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must lie between 0 and 1, and the tolerance above 0"
        )
    join_keys = ["host", "trusted"]
    forward = links.select(
        col("source").alias("host"),
        lit(True).alias("trusted"),
        col("target").alias("next"),
    )
    edges = forward.union(links.select("target", lit(False), "source"))
    with ScratchSpace(links.sparkSession) as scratch:
        degrees = edges.groupBy(*join_keys).agg(count("*").alias("degree"))
        edges = scratch.store(
            join_lookup(edges, degrees, join_keys, fact_count="degree")
        )
        frontiers = [
            measured_checkpoint(seeds.withColumn("mass", lit(1.0)), left=F.sum("mass"))
        ]
        while (frontiers[-1].totals["left"] or 0) > tolerance:
            messages = join_lookup(edges, frontiers[-1], join_keys).groupBy(
                col("next").alias("host"), "trusted"
            )
            incoming_mass = messages.agg(
                F.sum(damping * col("mass") / col("degree")).alias("mass")
            )
            frontiers.append(measured_checkpoint(incoming_mass, left=F.sum("mass")))

    contributions = frontiers[0].frame
    for frontier in frontiers[1:]:
        contributions = contributions.union(frontier.frame)
    retained_mass = (1 - damping) * col("mass")
    # Round off floating-point error from summation order, so that equal trust and distrust compare as equal.
    digits = 6 - math.floor(math.log10(tolerance))
    return contributions.groupBy("host").agg(
        F.round(
            F.sum(when(col("trusted"), retained_mass).otherwise(0.0)), digits
        ).alias("trust"),
        F.round(
            F.sum(when(col("trusted"), 0.0).otherwise(retained_mass)), digits
        ).alias("distrust"),
    )


def with_url_verdicts(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    min_distrust: float = 0.02,
    listed: DataFrame | None = None,
    **pagerank_opts: float,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the host's ``trust`` and ``distrust``, and a ``verdict`` to every page.

    ``pages`` must have ``url`` and ``html`` columns. A matching rule takes precedence. Any other page is blocked if
    its host's distrust is at least ``min_distrust`` and exceeds its trust; ties are allowed. Null HTML has no links.
    A page without a host is excluded from the graph and allowed. Duplicate pages and links add no extra edges.

    Seeds come from :func:`host_seeds`, overridden by any allowlist and blocklist entries in ``listed``.
    """
    pages_with_rules = with_url_rules(pages, rules)
    links = checkpoint(host_links(pages_with_rules))
    seeds = host_seeds(pages_with_rules, links, blocked_words)
    scores = propagate_trust(
        links,
        seeds if listed is None else with_listed_hosts(seeds, listed),
        **pagerank_opts,
    )
    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    graph_verdict = when(
        (distrust >= min_distrust) & (distrust > trust), "block"
    ).otherwise("allow")
    return with_lookup(pages_with_rules, col("host"), scores).withColumns(
        {
            "trust": trust,
            "distrust": distrust,
            "verdict": coalesce("verdict", graph_verdict),
        }
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
