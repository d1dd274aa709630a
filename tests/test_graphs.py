"""Tests for graph algorithms on worst-case topologies: long paths, hubs and deep forks."""

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest

from ledgerloom.graph import adjacency, funds, routes
from ledgerloom.graph.communities import address_communities
from ledgerloom.graph.components import (
    address_components,
    compose_labellings,
    iter_contractions,
)
from ledgerloom.graph.forest import find_roots
from ledgerloom.graph.funds import miner_fund_trace, value_taint_shares
from ledgerloom.graph.lineage import first_funder_roots, main_chain_resolution
from ledgerloom.graph.pagerank import address_pagerank
from ledgerloom.sources.literals import create_dataframe
from ledgerloom.sql_definitions import load_sql_definitions
from tests.comparing import assert_same_table, query_export, rows
from tests.exports import block, generate_transactions, transaction, write_export
from tests.measuring import measure_disk_bytes


def write_edges_export(tmp_path, edges) -> str:
    transactions = [
        transaction(n, from_address=src, to_address=dst)
        for n, (src, dst) in enumerate(edges)
    ]
    return write_export(tmp_path, raw_transactions=transactions)


def write_transfers_export(tmp_path, transfers) -> str:
    transactions = [
        transaction(n, from_address=src, to_address=dst, block_timestamp=ts)
        for n, (src, dst, ts) in enumerate(transfers)
    ]
    return write_export(tmp_path, raw_blocks=[block()], raw_transactions=transactions)


def test_fund_trace_follows_time_order_for_at_most_four_hops(spark, tmp_path):
    chain = [
        ("0xm", "a", 10),
        ("a", "b", 20),
        ("b", "c", 30),
        ("c", "d", 40),
        ("d", "too far", 50),
    ]
    export = write_transfers_export(
        tmp_path, [*chain, ("a", "too soon", 10), ("0xm", "c", 99), ("b", "0xm", 25)]
    )
    traced = rows(miner_fund_trace(spark, export), "address", "hops", "earliest_time")
    assert traced == [("a", 1, 10), ("b", 2, 20), ("c", 1, 30), ("d", 4, 40)]


def test_funder_is_parent_only_if_funded_earlier_or_never(spark, tmp_path):
    transfers = [
        ("r", "a", 10),
        ("s", "a", 10),
        ("a", "b", 20),
        ("b", "c", 20),
        ("c", "d", 30),
    ]
    result_df = first_funder_roots(spark, write_transfers_export(tmp_path, transfers))
    assert rows(result_df, "address", "funder", "root", "depth", "family_size") == [
        ("a", "r", "r", 1, 3),
        ("b", "a", "r", 2, 3),
        ("c", "b", "c", 0, 2),
        ("d", "c", "c", 1, 2),
        ("r", None, "r", 0, 3),
        ("s", None, "s", 0, 1),
    ]


def test_roots_are_found_at_any_depth(spark, scratch):
    names = [f"n{n}" for n in random.Random(1).sample(range(9000), 1500)]
    path = [(names[0], None), *((child, parent) for parent, child in pairwise(names))]
    star = [("hub", None), *((f"leaf{n}", "hub") for n in range(50))]
    parents_df = create_dataframe(
        spark, path + star, "node string, parent string"
    ).repartition(5)
    expected = [(name, names[0], depth) for depth, name in enumerate(names)]
    expected += [(node, "hub", int(parent is not None)) for node, parent in star]
    assert rows(find_roots(parents_df, scratch), "node", "root", "depth") == sorted(
        expected
    )


def test_main_chain_resolves_long_side_branch_and_tied_tips(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def make_branch(name, heights, parent):
        hashes = [f"{name}{height}" for height in heights]
        lineage = zip(heights, hashes, [parent, *hashes], strict=False)
        return [
            block(height, hash=block_hash, parent_hash=parent_hash)
            for height, block_hash, parent_hash in lineage
        ]

    blocks = [
        *make_branch("main", range(300), None),
        *make_branch("rival", range(100, 300), "main99"),
        *make_branch("twig", range(200, 205), "rival199"),
        *make_branch("leap", range(500, 503), "main299"),
    ]
    export = write_export(tmp_path, raw_blocks=blocks)
    resolved_df = main_chain_resolution(spark, export)
    assert_same_table(
        resolved_df,
        query_export(export, load_sql_definitions()["main_chain_resolution"]),
    )
    assert rows(resolved_df.filter("hash = 'twig204'"), "tip_hash", "side_depth") == [
        ("main299", 105)
    ]


def test_long_path_is_one_connected_component(spark, tmp_path):
    path = [f"p{n:04}" for n in range(1200)]
    export = write_edges_export(
        tmp_path, [*pairwise(path), ("y", "x"), ("z", "z"), ("z", None)]
    )
    expected = [(address, "p0000", 1200) for address in path] + [
        ("x", "x", 2),
        ("y", "x", 2),
    ]
    assert rows(address_components(spark, export)) == expected


def test_graph_too_large_for_one_task_is_contracted_in_multiple_steps(spark, scratch):
    vertices = random.Random(1).sample(range(900), 900)
    edges_df = create_dataframe(
        spark,
        [*pairwise(vertices[:600]), *pairwise(vertices[600:])],
        "src long, dst long",
    )
    steps = list(
        iter_contractions(
            scratch.freeze(edges_df.repartition(6)), scratch, edges_per_task=150
        )
    )
    labels = dict(rows(compose_labellings(steps), "vertex", "label"))
    assert len(steps) >= 3
    assert [labels[vertex] for vertex in vertices] == [labels[vertices[0]]] * 600 + [
        labels[vertices[-1]]
    ] * 300
    assert labels[vertices[0]] != labels[vertices[-1]]


@pytest.mark.parametrize("job", [address_pagerank, value_taint_shares])
def test_sharding_hubs_does_not_change_results(spark, hostile_export, monkeypatch, job):
    monkeypatch.setattr(routes, "_EDGES_PER_SHARD", 3)
    expected = query_export(hostile_export, load_sql_definitions()[job.__name__])
    assert_same_table(job(spark, hostile_export), expected)


@pytest.mark.parametrize("edges", ["ab bc ca", "ab bc ca da", "ab ba"])
def test_pagerank_without_dangling_nodes_matches_power_iteration(
    spark, tmp_path, edges
):
    edge_list = edges.split()
    addresses = set(edges) - {" "}
    scores = dict.fromkeys(addresses, 1 / len(addresses))
    for _ in range(20):
        scores = {
            a: 0.15 / len(addresses)
            + 0.85 * sum(scores[src] for src, dst in edge_list if dst == a)
            for a in addresses
        }
    actual = dict(
        rows(
            address_pagerank(spark, write_edges_export(tmp_path, edge_list)),
            "address",
            "score",
        )
    )
    assert actual == pytest.approx(scores)
    assert sum(actual.values()) == pytest.approx(1)


def test_taint_persists_while_address_is_idle_for_weeks(spark, tmp_path):
    transfers = [
        ("0xm", "a", 1, 1.0),
        ("x", "a", 2, 3.0),
        ("a", "b", 2, 2.0),
        ("a", "c", 16, 2.0),
    ]
    transfers += [
        (src, dst, day, 1.0) for day in range(3, 16) for src, dst in ("xy", "yz")
    ]
    transactions = [
        transaction(
            n, from_address=src, to_address=dst, date=f"2026-01-{day:02}", value=value
        )
        for n, (src, dst, day, value) in enumerate(transfers)
    ]
    shares_df = value_taint_shares(
        spark,
        write_export(tmp_path, raw_blocks=[block()], raw_transactions=transactions),
    )
    assert rows(shares_df, "address", "taint_share") == [
        ("a", 0.25),
        ("b", 1),
        ("c", 0.25),
        ("y", 0),
        ("z", 0),
    ]


def test_independent_dates_share_one_propagation_step(spark, tmp_path, monkeypatch):
    # The malformed dates are synthetic.
    transfers = [
        ("0xm", "a", "2026-01-01"),
        ("x", "a", "2026-01-02"),
        ("b", "c", "unknown"),
    ]
    transfers += [("a", "b", f"2026/{n}") for n in range(60)]
    transactions = [
        transaction(n, from_address=src, to_address=dst, date=date)
        for n, (src, dst, date) in enumerate(transfers)
    ]
    monkeypatch.setattr(funds, "send", send_spy := Mock(wraps=funds.send))
    shares_df = value_taint_shares(
        spark,
        write_export(tmp_path, raw_blocks=[block()], raw_transactions=transactions),
    )
    assert rows(shares_df, "address", "taint_share") == [
        ("a", 0.5),
        ("b", 0.5),
        ("c", 0.5),
    ]
    assert send_spy.call_count == 3


def test_planted_communities_are_recovered_despite_hub(spark, tmp_path):
    cliques = [[f"c{clique}-{member}" for member in range(9)] for clique in range(6)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(member, "exchange") for clique in cliques for member in clique]
    export = write_edges_export(
        tmp_path, [*edges, ("island1", "island2"), ("c0-0", "c0-0"), ("c0-0", None)]
    )
    actual = dict(rows(address_communities(spark, export), "address", "community"))
    assert actual.pop("exchange") in {clique[0] for clique in cliques}
    assert actual == {member: clique[0] for clique in cliques for member in clique}


def test_large_dense_communities_are_recovered(spark, tmp_path):
    rng = random.Random(1)
    cliques = [
        [f"c{clique}-{member:03}" for member in range(200)] for clique in range(3)
    ]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [
        (rng.choice(left), rng.choice(right))
        for left, right in pairwise(cliques)
        for _ in range(20)
    ]
    actual = dict(
        rows(
            address_communities(spark, write_edges_export(tmp_path, edges)),
            "address",
            "community",
        )
    )
    assert actual == {member: clique[0] for clique in cliques for member in clique}


def test_sample_communities_have_high_modularity(spark, sample_export):
    result_df = address_communities(spark, sample_export)
    community_by_address = dict(rows(result_df, "address", "community"))
    components = query_export(
        sample_export, load_sql_definitions()["address_components"]
    )
    assert len(community_by_address) == max(components["component_size"].to_pylist())

    endpoints_sql = "max(trim(from_address, ' ')) AS a, max(trim(to_address, ' ')) AS b"
    sql = f"SELECT {endpoints_sql} FROM raw_transactions WHERE hash NOTNULL GROUP BY trim(hash, ' ') HAVING a <> b"
    edges = [
        (community_by_address[a], community_by_address[b])
        for a, b in rows(query_export(sample_export, sql))
        if a in community_by_address
    ]
    volumes = Counter(endpoint for edge in edges for endpoint in edge)
    internal_edge_counts = Counter(a for a, b in edges if a == b)
    expected_internal_share = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert internal_edge_counts.total() / len(edges) - expected_internal_share > 0.3
    for community, share in set(
        rows(result_df, "community", "community_internal_share")
    ):
        assert share == pytest.approx(
            2 * internal_edge_counts[community] / volumes[community]
        )


def test_sharding_hubs_does_not_change_communities(spark, tmp_path, monkeypatch):
    export = write_export(
        tmp_path, raw_transactions=generate_transactions(100, addresses=30)
    )
    unsharded = rows(address_communities(spark, export, min_gain=0.5))
    monkeypatch.setattr(adjacency, "_TIES_PER_SHARD", 6)
    assert rows(address_communities(spark, export, min_gain=0.5)) == unsharded


def test_community_detection_bounds_disk_bytes_per_transaction(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    export = write_export(
        tmp_path, raw_transactions=generate_transactions(20_000, addresses=2000)
    )
    assert (
        measure_disk_bytes(
            spark, lambda: address_communities(spark, export, min_gain=0.5)
        )
        / 20_000
        < 800
    )


def test_empty_input_returns_no_communities(spark, empty_export):
    assert address_communities(spark, empty_export).isEmpty()
