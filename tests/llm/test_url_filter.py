from collections import Counter

import numpy as np
import pytest

from chartlake.llm.queries import URL_RULES
from chartlake.llm.url_filter import PropagationConfig, classify_urls, propagate_trust
from tests.llm.samples import with_clashing_columns

PAGES = "page_id long, url string, html string"
RULES = "host string, path string, verdict string"


def test_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.ORG/es/x?u=http://b.com/de/",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://x.org?a=/", "x.org", "", None, "allow"),
        ("http://x.org:80/", "x.org:80", "/", None, "allow"),
        ("://com/de/\nä", "com", "/de/\nä", "com/de/", "block"),
        ("http://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
        ("http://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    html_bodies = [None, "", "<a " * 100_000, "<!--" * 100_000]
    pages_df = spark.createDataFrame(
        [(None, case[0], html_bodies[i % 4]) for i, case in enumerate(cases)], PAGES
    )
    classified_df = classify_urls(
        with_clashing_columns(pages_df), spark.createDataFrame(list(URL_RULES), RULES)
    )
    assert Counter(tuple(row)[1:5] for row in classified_df.collect()) == Counter(
        case[1:] for case in cases
    )


def test_distrust_propagates_backward_and_trust_forward(spark):
    def make_links(*hosts):
        return "".join(
            f'<A class="x" HREF="https://{host}/page">link</a>' for host in hosts
        )

    html_by_host = {
        "good.test": make_links("vouched.test"),
        "vouched.test": make_links("bad.test"),
        "farm.test": make_links("BAD.test", "bad.test", "farm.test"),
        "feeder.test": "<a href=//farm.test>",
        "bad.test": make_links("victim.test"),
        "victim.test": f"<!-- {make_links('bad.test')} --><script>{make_links('bad.test')}</script><a href='/bad.test'>",
        "fan.test": make_links("uncrawled-casino.test"),
        "casinos.test": "",
    }
    pages_df = spark.createDataFrame(
        [(1, f"http://{host}/", html) for host, html in html_by_host.items()], PAGES
    )
    rules_df = spark.createDataFrame(
        [("good.test", "/", "allow"), ("bad.test", None, "block"), (None, None, None)],
        RULES,
    )
    blocked_hosts = {
        row.host
        for row in classify_urls(pages_df, rules_df, ["casino"])
        .filter("verdict = 'block'")
        .collect()
    }
    assert blocked_hosts == {"bad.test", "farm.test", "feeder.test", "fan.test"}


def test_scores_solve_the_pagerank_equations(spark):
    adjacency = np.random.default_rng(3).random((30, 30)) < 0.1
    adjacency[1:, 0] = True
    edges_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in zip(*np.nonzero(adjacency))],
        "host string, target string",
    )
    seeds_df = spark.createDataFrame(
        [("5", True), ("0", False)], "host string, trusted boolean"
    )
    small_task_config = PropagationConfig(0.5, 1e-4, links_per_task=64)
    scores = {
        int(row.host): row
        for row in propagate_trust(edges_df, seeds_df, small_task_config).collect()
    }
    for name, matrix, seed in (("trust", adjacency, 5), ("distrust", adjacency.T, 0)):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.5 * transition_matrix.T, np.eye(30)[seed]
        )
        assert [
            scores[host][name] if host in scores else 0 for host in range(30)
        ] == pytest.approx(expected, abs=1e-4)


def test_blocks_link_farms_and_their_hubs_regardless_of_size(spark):
    outlinks = {"trusted.test": ["torn.test"], "torn.test": ["spam.test"]}
    expected = {"trusted.test": ("allow", 0.85**2), "torn.test": ("allow", 0.85)}
    for size in (16, 900, 5000):
        farm_hosts = [f"farm{size}-{i}.test" for i in range(size)]
        outlinks |= dict.fromkeys(farm_hosts, [f"spam-{size}.test"]) | {
            f"hub{size}.test": farm_hosts
        }
        # Solve the distrust equations for the seed, a representative link farm host and the hub.
        _, member_score, hub_score = np.linalg.solve(
            [[1, 0, 0], [-0.85 / size, 1, 0], [0, -0.85 * size, 1]], [1, 0, 0]
        )
        expected |= dict.fromkeys(farm_hosts, ("block", member_score)) | {
            f"hub{size}.test": ("block", hub_score)
        }
    rows = [
        (1, f"http://{host}/", "".join(f"<a href=//{target}>" for target in targets))
        for host, targets in outlinks.items()
    ]
    rules_df = spark.createDataFrame([("trusted.test", "/", "allow")], RULES)
    classified_rows = classify_urls(
        spark.createDataFrame(rows, PAGES), rules_df, ["spam"]
    ).collect()
    assert {
        row.host: (row.verdict, pytest.approx(row.distrust)) for row in classified_rows
    } == expected
