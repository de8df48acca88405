"""Tests for URL rules and trust propagation over the link graph, using synthetic hosts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from reelroute.llm import queries, url_filter
from reelroute.llm.queries_sql import MATCHING_URL_RULES
from reelroute.llm.url_filter import Rule
from tests.llm.corpus import run_sql
from tests.support import assert_rows, get_physical_plan, rows_of


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.classify_urls(spark, corpus_dir)
    assert_rows(
        result.select("page_id", "host", "path", "rule"),
        rows_of(run_sql(MATCHING_URL_RULES, corpus_dir)),
    )
    assert {row.verdict for row in result.collect()} <= {"allow", "block"}
    assert not re.search("Python|Arrow", get_physical_plan(result))


def test_longest_matching_rule_takes_precedence(frame):
    expected = [
        ("https://a.WWW.example.com/en/x", "www.example.com/en/", "allow"),
        ("https://awww.example.com/en/?q", "example.com/en/", "block"),
        ("https://example.com/EN/", "com/", "allow"),
        ("https://example.com", None, None),
        ("https://telecom/", None, None),
        ("https://a.org/?to=http://b.net/es/", None, None),
    ]
    result = url_filter.with_url_rules(
        frame([row[:1] for row in expected], "url string"), queries.URL_RULES
    )
    assert_rows(result.select("url", "rule", "verdict"), expected)


def test_trust_propagation_matches_linear_system_solution(frame):
    rng = random.Random(1)
    links = {tuple(rng.sample(range(12), 2)) for _ in range(25)}
    adjacency = np.zeros((12, 12))
    adjacency[tuple(zip(*links))] = 1

    def solve(matrix: np.ndarray, seed: int) -> np.ndarray:
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(12) - 0.4 * transition_matrix.T, 0.6 * np.eye(12)[seed]
        )

    source, target = min(links)
    links_df = frame(
        [(str(a), str(b)) for a, b in links], "source string, target string"
    )
    seeds_df = frame(
        [(str(source), True), (str(target), False)], "host string, trusted boolean"
    )
    scores = np.zeros((12, 2))
    for host, *host_scores in url_filter.propagate_trust(
        links_df, seeds_df, damping=0.4
    ).collect():
        scores[int(host)] = host_scores
    assert scores == pytest.approx(
        np.column_stack([solve(adjacency, source), solve(adjacency.T, target)]),
        abs=1e-3,
    )


def test_distrust_blocks_host_after_fan_out_and_fan_in(frame):
    intermediate_urls = [f"http://feeder{i}.org/" for i in range(1000)]
    pages = [(url, "<a href='http://casino.org'>") for url in intermediate_urls]
    pages.append(
        ("http://hub.org/", "".join(f"<a href='{url}'>" for url in intermediate_urls))
    )
    verdicts_df = url_filter.with_url_verdicts(
        frame(pages, "url string, html string"), []
    )
    (hub,) = verdicts_df.filter("host = 'hub.org'").collect()
    assert (hub.distrust, hub.verdict) == (pytest.approx(0.15 * 0.85**2), "block")


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted(frame, as_if_huge):
    pages = [
        ("good.org", '<a href="http://friend.org/x">', "allow"),
        (
            "friend.org",
            "<A class=x HREF=//BAD.org> <a href='https://good.example'>",
            "allow",
        ),
        ("feeder.org", "<a href='https://bad.org/'>", "block"),
        ("feeder.org", "<a href='https://bad.org/'>", "block"),
        ("second.org", "<a href='https://feeder.org'>", "block"),
        (
            "warner.org",
            "<a href='https://bad.org/' rel='nofollow'> <a href='/bad.org'>",
            "allow",
        ),
        ("bad.org", "<a href='https://victim.org'>", "block"),
        ("victim.org", None, "allow"),
        ("tipster.org", "<a href='https://big-casino.org'>", "block"),
    ]
    pages_df = frame(
        [(f"http://{host}/", html) for host, html, _ in pages],
        "url string, html string",
    )
    rules = [
        Rule("allow", "good.org", "/"),
        Rule("allow", "bad.org", "/"),
        Rule("block", "bad.org", "/"),
    ]
    verdicts_df = url_filter.with_url_verdicts(pages_df, rules)
    assert_rows(
        verdicts_df.select("host", "verdict"),
        [(host, verdict) for host, _, verdict in pages],
    )


def test_listed_seed_hosts_take_precedence_over_hostname_heuristics(frame):
    pages = [
        ("listed.org", None, "block"),
        ("fan.org", "<a href='https://listed.org'>", "block"),
        ("disputed.org", None, "block"),
        ("casino-history.org", None, "allow"),
        ("casino.org", None, "block"),
        ("unjudged.org", None, "allow"),
        ("", None, "allow"),
    ]
    listed_hosts = [
        ("LISTED.org", False),
        ("disputed.org", True),
        ("disputed.org", False),
        ("casino-history.org", True),
    ]
    listed_hosts += [("unjudged.org", None), (None, False), ("", False)]
    pages_df = frame(
        [(f"http://{host}/", html) for host, html, _ in pages],
        "url string, html string",
    )
    verdicts_df = url_filter.with_url_verdicts(
        pages_df, [], listed=frame(listed_hosts, "host string, trusted boolean")
    )
    assert_rows(
        verdicts_df.select("host", "verdict"),
        [(host, verdict) for host, _, verdict in pages],
    )


def test_rule_matching_ignores_case_for_host_but_not_path(frame):
    pages_df = frame(
        [("http://www.example.org/A/1",), ("http://EXAMPLE.org/a/1",)], "url string"
    )
    result = url_filter.with_url_rules(pages_df, [Rule("block", "Example.ORG", "/A/")])
    assert_rows(
        result.select("path", "rule", "verdict"),
        [("/A/1", "example.org/A/", "block"), ("/a/1", None, None)],
    )
