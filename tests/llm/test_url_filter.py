"""Tests for URL rules and link-graph trust propagation, checked against power iteration. All data is synthetic."""

import random
from collections import Counter

import pytest

from patentloom.llm import queries
from patentloom.llm.url_filter import (
    PropagationSettings,
    UrlRule,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from patentloom.session import create_literal_table
from tests.llm.support import read_input_rows, table
from tests.support import assert_same_rows, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def page(host, *targets):
    return (
        0,
        f"https://{host}/",
        "".join(f'<a href="http://{target}/x">link</a>' for target in targets),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.ORG/en/12?x=/y#z",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://a.example.org/ES/", "a.example.org", "/ES/", "org/", "allow"),
        ("http://example.org?q=/es/", "example.org", "", None, "allow"),
        ("http://Ä.com/de/a\nb#c", "Ä.com", "/de/a\nb", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            "x://casino.com/fr/?u=http://b.org/",
            "casino.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        (
            "x://casino.com/it/" + "a" * 100_000,
            "casino.com",
            "/it/" + "a" * 100_000,
            None,
            "block",
        ),
        ("x://occasinos.com/", "occasinos.com", "/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(spark, [(None, url, None) for url, *_ in cases] * 2, PAGES_SCHEMA)
    classified_df = classify_urls(pages_df, queries.URL_RULES)
    assert_same_rows(
        [row[1:5] for row in classified_df.collect()], [case[1:] for case in cases] * 2
    )


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<A class=x HREF='HTTPS://B.net?q'> <a href=//c.net> <a href="/own"> <a href="http://a.net/self">
        <img src="http://image.net/"> <a data-href="http://no.net/"> <a href="http://b.net/again">"""
    links_df = extract_host_links(
        table(spark, [(1, "http://a.net/", html), (2, None, html)], PAGES_SCHEMA)
    )
    assert_same_rows(collect_rows(links_df), [("a.net", "b.net"), ("a.net", "c.net")])


def test_trust_and_distrust_match_power_iteration(spark):
    rng = random.Random(5)
    links = {
        (f"h{rng.randrange(40)}", f"h{rng.choice([0, rng.randrange(40)])}")
        for _ in range(150)
    }
    seeds = [
        ("h1", "allow"),
        ("h2", "allow"),
        ("h2", "allow"),
        ("h0", "block"),
        ("alone", "block"),
        (None, "block"),
    ]

    def propagate_scores(edges, seed_hosts):
        out_degrees = Counter(src for src, _ in edges)
        scores = Counter()
        for _ in range(5):
            next_scores = Counter(dict.fromkeys(seed_hosts, 0.15))
            for src, dst in edges:
                next_scores[dst] += 0.85 * scores[src] / out_degrees[src]
            scores = +next_scores
        return scores

    trust = propagate_scores(links, ["h1", "h2"])
    distrust = propagate_scores([link[::-1] for link in links], ["h0", "alone"])
    reputation_df = compute_host_reputation(
        create_literal_table(spark, links, "host string, target string"),
        create_literal_table(spark, seeds, "host string, verdict string"),
        PropagationSettings(steps=4),
    )
    expected = [
        (host, float(trust[host]), float(distrust[host])) for host in trust | distrust
    ]
    assert_same_rows(collect_rows(reputation_df), expected)


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(spark):
    pages = [
        page("bad.net", "victim.net"),
        page("farm.net", "bad.net"),
        page("feeder.net", "farm.net"),
        page("library.org", "news.net"),
        page("news.net", "bad.net"),
        page("victim.net"),
        page("shill.net", "listed.net"),
    ]
    rules = [UrlRule("allow", "org"), UrlRule("block", "bad.net")]
    blocklist_df = create_literal_table(
        spark, [("Listed.net", "block")], "host string, verdict string"
    )
    classified_df = classify_urls(
        table(spark, pages, PAGES_SCHEMA), rules, blocklist_df
    )
    blocked_hosts = {
        row.host for row in classified_df.collect() if row.verdict == "block"
    }
    assert blocked_hosts == {"bad.net", "farm.net", "feeder.net", "shill.net"}


@pytest.mark.parametrize("size", [10, 1000])
def test_link_farm_verdict_is_independent_of_size(spark, size):
    farm_pages = [page(f"farm{i}.net", "bad.net") for i in range(size)]
    feeder_pages = [page(f"feeder{i}.net", "farm0.net") for i in range(size)]
    benign_hosts = [f"shop{i}.net" for i in range(30)]
    # The directory passes a little trust to one link-farm host. One bad link against thirty benign ones
    # is not enough to block the directory.
    trusted_pages = [
        page("library.org", "directory.net"),
        page("directory.net", "farm1.net", *benign_hosts),
    ]
    rules = [UrlRule("allow", "org"), UrlRule("block", "bad.net")]
    rows = classify_urls(
        table(spark, farm_pages + feeder_pages + trusted_pages, PAGES_SCHEMA), rules
    ).collect()
    assert Counter(row.verdict for row in rows) == {"block": 2 * size, "allow": 2}
    assert {row.host for row in rows if row.verdict == "allow"} == {
        "library.org",
        "directory.net",
    }


def test_url_verdicts_classifies_every_page(spark, given_folder):
    rows = queries.url_verdicts(spark, given_folder).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        row["page_id"] for row in read_input_rows(given_folder, "pages")
    )
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all(
        row.trust == pytest.approx(0.15)
        for row in rows
        if row.rule == "org/" and not row.distrust
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA)).collect() == []
