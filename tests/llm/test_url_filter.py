"""Test URL rule matching, and check reputation propagation against an exact solution. All hosts and pages are fictional."""

import random
import re
from unittest import mock

import numpy as np
import pytest

from stockcast.llm import url_filter
from stockcast.llm.queries import URL_RULES
from stockcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    host_reputation,
    classify_urls,
    match_listed_hosts,
)
from stockcast.session import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, column

SEED_SCHEMA = "host string, verdict string"


def make_pages(spark, rows):
    return create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(1)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/A?x=/1#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", ALLOW),
        ("http://example.com?next=http://net/es/", "example.com", "", None, ALLOW),
        ("http://É.net/es/\nx", "É.net", "/es/\nx", "net/es/", BLOCK),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, ALLOW),
        ("file:///es/", "", "/es/", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    classified_df = classify_urls(
        with_conflicting_columns(
            make_pages(spark, [(None, url, None) for url, *_ in cases])
        ),
        URL_RULES,
    )
    assert_same_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = """<A class=x HREF = 'HTTP://B.test/x'> <a href="//c.test?q"> <a href=https://d.test> <a href="/own">
        <a href="https://a.test/own"> <a data-href="https://e.test"> <img src="https://f.test"> <a href="//b.test">"""
    links = extract_host_links(
        make_pages(spark, [(1, "https://a.test/", html), (2, None, html)])
    )
    assert_same_rows(links, [("a.test", f"{name}.test") for name in "bcd"])


def test_blocks_hosts_linking_to_blocked_host_unless_trust_outweighs_distrust(spark):
    outlinks = {
        "spam": ["victim"],
        "farm": ["spam"],
        "feeder": ["farm"],
        "news": ["spam"],
        "library": ["news"],
    }
    rows = [
        (
            1,
            f"https://{host}.test/",
            "".join(
                f'<a href="https://{dst}.test/">' for dst in outlinks.get(host, [])
            ),
        )
        for host in [*outlinks, "victim", "stranger"]
    ]
    seeds = create_literal_df(spark, [("library.test", ALLOW)], SEED_SCHEMA)
    verdicts = column(
        classify_urls(make_pages(spark, rows), [Rule(BLOCK, "spam.test")], seeds),
        "verdict",
        by="host",
    )
    assert {host for host, verdict in verdicts.items() if verdict == BLOCK} == {
        "spam.test",
        "farm.test",
        "feeder.test",
    }


def test_host_list_matches_subdomains_by_longest_suffix(spark):
    host_list = [
        ("Spam.test", BLOCK),
        ("ok.spam.test", ALLOW),
        ("both.test", ALLOW),
        *[("both.test", BLOCK)] * 2,
    ]
    host_list += [(None, BLOCK), ("", BLOCK), ("test", None), ("test", "maybe")]
    verdicts = {
        "spam.test": BLOCK,
        "a.b.c.spam.test": BLOCK,
        "x.ok.spam.test": ALLOW,
        "both.test": BLOCK,
    }
    hostnames = [
        *verdicts,
        "spam.test",
        "nospam.test",
        "spam.test.example",
        "." * 50_000,
        "",
        None,
    ]
    hosts = with_conflicting_columns(
        create_literal_df(spark, [(name,) for name in hostnames], "host string")
    )
    assert_same_rows(
        match_listed_hosts(hosts, create_literal_df(spark, host_list, SEED_SCHEMA)),
        list(verdicts.items()),
    )
    assert match_listed_hosts(
        hosts, create_literal_df(spark, [], SEED_SCHEMA)
    ).isEmpty()


def test_distrust_propagates_from_blocklisted_subdomain_without_pages(spark):
    rows = [
        (1, "https://farm.test/", '<a href="https://www.spam.test/">'),
        (2, "https://stranger.test/", None),
    ]
    classified_df = classify_urls(
        make_pages(spark, rows),
        [],
        create_literal_df(spark, [("spam.test", BLOCK)], SEED_SCHEMA),
    )
    assert column(classified_df, "verdict", by="page_id") == {1: BLOCK, 2: ALLOW}


def test_scores_match_exact_pagerank_with_salted_hub(spark):
    rng, n, damping = random.Random(2), 30, 0.3
    links = {tuple(rng.sample(range(n), 2)) for _ in range(50)} | {
        (0, dst) for dst in range(1, n)
    }
    adjacency = np.zeros((n, n))
    adjacency[tuple(zip(*links))] = 1
    scores = host_reputation(
        create_literal_df(
            spark, [tuple(map(str, link)) for link in links], "src string, dst string"
        ),
        create_literal_df(
            spark, [("0", ALLOW), ("1", ALLOW), ("2", BLOCK)], SEED_SCHEMA
        ),
        damping,
        tolerance=1e-3,
        links_per_lane=4,
    ).collect()
    for score_col, graph, seeds in [
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ]:
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n) - damping * transition_matrix.T, np.isin(np.arange(n), seeds)
        )
        assert {int(row.host): row[score_col] for row in scores} == pytest.approx(
            dict(enumerate(expected)), abs=1e-3
        )


def test_later_iterations_do_not_shuffle_cached_graph(spark, capsys):
    session = spark.newSession()
    original_propagate = url_filter._next_wave
    plans = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def capture_plan(*args):
        original_propagate(*args).explain()
        plans.append(capsys.readouterr().out)
        return original_propagate(*args)

    with mock.patch.object(url_filter, "_next_wave", capture_plan):
        links = create_literal_df(session, [("a", "b")], "src string, dst string")
        host_reputation(links, create_literal_df(session, [("a", ALLOW)], SEED_SCHEMA))
    parent_operators = re.findall(r"(.*)\n.*Filter .*\n.*InMemoryTableScan", plans[-1])
    assert len(parent_operators) == 2 and not re.search(
        "Exchange|Sort", "".join(parent_operators)
    )
