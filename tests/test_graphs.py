"""Tests for graph analyses on topologies missing from the sample tables, checked against plain Python."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.rows import (
    timestamp_at,
    failed_login,
    failed_logins,
    successful_login,
    table,
    collect_sorted,
    values,
)
from vigilog.operators.graphs import campaigns, login_graph, wordlists


def test_long_chain_forms_one_campaign_and_ignores_common_usernames(spark):
    chain = [f"ip{n:03}" for n in random.Random(1).sample(range(300), 300)]
    rows = [
        failed_login(ip, user=f"name{n + offset}")
        for n, ip in enumerate(chain)
        for offset in (0, 1)
        for _ in range(3)
    ]
    rows += failed_logins("real name", range(6), "kim") + [
        failed_login("ip000", user="kim"),
        successful_login("desk", user="kim"),
    ]
    rows += (
        failed_logins("common name", range(6))
        + [failed_login("ip000")]
        + [failed_login(f"quiet{n}") for n in range(19)]
    )
    result_df = campaigns.find_attack_campaigns(table(spark, "auth_logs", rows))
    singletons = [(ip, ip, 1, 6) for ip in ("common name", "real name")]
    assert collect_sorted(result_df) == sorted(
        [(ip, "ip000", 300, 1802) for ip in chain] + singletons
    )


def test_compromise_spreads_only_forward_in_time_along_earliest_path(spark):
    rows = failed_logins("ip0", range(10, 16)) + [
        successful_login("ip0", 9, "too early"),
        successful_login("ip0", 999, "user7"),
    ]
    for step in range(8):
        rows += [
            successful_login(f"ip{step}", 10 + step, f"user{step}"),
            successful_login(f"ip{step + 1}", 10 + step, f"user{step}"),
        ]
    expected = [("ip", "ip0", timestamp_at(10), True)]
    expected += [
        ("account", f"user{step}", timestamp_at(10 + step), False) for step in range(8)
    ]
    expected += [
        ("ip", f"ip{step + 1}", timestamp_at(10 + step), False) for step in range(8)
    ]
    assert collect_sorted(
        login_graph.trace_compromise_spread(table(spark, "auth_logs", rows))
    ) == sorted(expected)


def test_120_hop_chain_converges_in_few_iterations(spark, monkeypatch):
    calls, original_offers = [], login_graph._offers
    monkeypatch.setattr(
        login_graph, "_offers", lambda *args: calls.append(1) or original_offers(*args)
    )
    rows = failed_logins("ip0", range(6)) + [
        successful_login(f"ip{(hop + 1) // 2}", hop, f"user{hop // 2}")
        for hop in range(120)
    ]
    expected = [("ip0", timestamp_at(0))] + [
        (f"user{n}", timestamp_at(2 * n)) for n in range(60)
    ]
    expected += [(f"ip{n + 1}", timestamp_at(2 * n + 1)) for n in range(60)]
    result_df = login_graph.trace_compromise_spread(table(spark, "auth_logs", rows))
    assert collect_sorted(result_df, "node", "reached_at") == sorted(expected)
    assert len(calls) < 25


def test_wordlist_similarity_handles_fingerprint_collisions(spark, monkeypatch):
    monkeypatch.setattr(wordlists, "_fingerprint", lambda: F.max(lit(0)))
    names_by_ip = {
        "a": range(10),
        "b": range(10, 20),
        "c": range(10, 20),
        "d": range(10),
        "e": range(2, 12),
    }
    rows = [
        failed_login(ip, user=f"name{name}")
        for ip, names in names_by_ip.items()
        for name in names
    ]
    actual = collect_sorted(
        wordlists.find_similar_wordlist_sources(table(spark, "auth_logs", rows))
    )
    assert actual == [
        ("a", "d", 10, 1.0),
        ("a", "e", 8, 8 / 12),
        ("b", "c", 10, 1.0),
        ("d", "e", 8, 8 / 12),
    ]


@pytest.mark.parametrize("steps", [1, 4, 5])
def test_risk_propagation_matches_reference_with_salted_hubs(spark, monkeypatch, steps):
    monkeypatch.setattr(login_graph, "EDGES_PER_LANE", 3)
    edges = {("hub", f"n{n}") for n in range(20)} | {
        (f"n{n}", f"n{n % 3}") for n in range(30)
    }
    rows = [successful_login(ip, user=user) for ip, user in edges] * 2
    rows += [
        row for ip in ("hub", "n4", "never in") for row in failed_logins(ip, range(6))
    ]

    neighbours = defaultdict(list)
    for ip, user in edges:
        neighbours["ip", ip].append(("account", user))
        neighbours["account", user].append(("ip", ip))
    scores = seed_scores = {
        node: 0.5 * (node in (("ip", "hub"), ("ip", "n4"))) for node in neighbours
    }
    for _ in range(steps):
        scores = {
            node: 0.15 * seed_scores[node]
            + 0.85 * sum(scores[peer] / len(neighbours[peer]) for peer in peers)
            for node, peers in neighbours.items()
        }
    actual = values(
        login_graph.propagate_risk(table(spark, "auth_logs", rows), steps=steps)
    )
    assert {(kind, node): score for kind, node, _, score in actual} == pytest.approx(
        scores
    )


def test_risk_is_zero_without_attack_sources(spark):
    result_df = login_graph.propagate_risk(
        table(spark, "auth_logs", [successful_login("a")]), steps=2
    )
    assert collect_sorted(result_df) == [
        ("account", "kim", 1, 0.0),
        ("ip", "a", 1, 0.0),
    ]


@pytest.mark.parametrize("min_similarity", [0.5, 0.3])
def test_wordlist_similarity_matches_all_pairs_jaccard(
    spark, monkeypatch, min_similarity
):
    monkeypatch.setattr(wordlists, "NAMES_PER_SHARD", 4)
    rng = random.Random(2)
    names_by_ip = {
        f"ip{n:02}": set(rng.sample(range(40), rng.randint(8, 36))) for n in range(50)
    }
    names_by_ip |= {f"twin{n}": names_by_ip["ip07"] for n in range(4)}
    names_by_ip |= {"half": set(range(100, 110)), "whole": set(range(100, 120))}
    rows = [
        failed_login(ip, user=f"name{name}")
        for ip, names in names_by_ip.items()
        for name in names
    ]

    expected = [
        (
            a,
            b,
            len(names_by_ip[a] & names_by_ip[b]),
            len(names_by_ip[a] & names_by_ip[b]) / len(names_by_ip[a] | names_by_ip[b]),
        )
        for a, b in combinations(
            sorted(ip for ip in names_by_ip if len(names_by_ip[ip]) >= 10), 2
        )
    ]
    result_df = wordlists.find_similar_wordlist_sources(
        table(spark, "auth_logs", rows * 2), min_similarity=min_similarity
    )
    assert collect_sorted(result_df) == [
        pair for pair in expected if pair[3] >= min_similarity
    ]
