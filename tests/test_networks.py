"""Test the graph and co-occurrence operators against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from farehouse.analytics import queries
from farehouse.operators import cooccurrence, paths
from farehouse.operators.components import connected_components
from farehouse.operators.pagerank import pagerank
from tests.support import assert_same, expected, table, to_sorted_tuples


def exact_pagerank(edges: list[tuple]) -> dict[str, float]:
    nodes = sorted({node for *endpoints, _ in edges for node in endpoints})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - transition.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def assert_shortest_paths(rows: list[tuple]) -> None:
    """Assert that each (*graph_key, source, target, cost, best_cost, best_path) row holds a shortest path."""
    graphs = defaultdict(dict)
    for *graph_key, source, target, cost, _, _ in rows:
        graphs[tuple(graph_key)][source, target] = cost
    for *graph_key, source, target, _, best_cost, best_path in rows:
        edges, dist = graphs[tuple(graph_key)], defaultdict(
            lambda: math.inf, {source: 0.0}
        )
        while updates := {
            b: dist[a] + cost
            for (a, b), cost in edges.items()
            if dist[a] + cost < dist[b]
        }:
            dist.update(updates)
        path_nodes = best_path.split(">")
        assert (path_nodes[0], path_nodes[-1]) == (source, target)
        assert (
            best_cost
            == pytest.approx(dist[target])
            == sum(edges[edge] for edge in pairwise(path_nodes))
        )


@pytest.mark.parametrize("edges_per_task", [1000, 40])
def test_connected_components_handles_long_chains(spark, edges_per_task):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(500, n) for n in range(501, 560)]
        + [(700, 700), (2, 1)]
    )
    edges += [(rng.randrange(800, 900), rng.randrange(800, 900)) for _ in range(50)]
    expected_components: list[set] = []
    for edge in map(set, edges):
        expected_components = [
            group for group in expected_components if not group & edge
        ] + [edge.union(*(group for group in expected_components if group & edge))]
    actual = defaultdict(list)
    for node, component in to_sorted_tuples(
        connected_components(table(spark, "a BIGINT, b BIGINT", edges), edges_per_task)
    ):
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected_components)
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_pagerank_handles_dangling_and_source_nodes(spark):
    edges = [
        ("a", "b", 3),
        ("a", "end", 1),
        ("b", "a", 1),
        ("b", "c", 2),
        ("c", "a", 1),
        ("start", "a", 5),
        ("c", "c", 1),
    ]
    actual = to_sorted_tuples(
        pagerank(table(spark, "source STRING, target STRING, weight BIGINT", edges))
    )
    assert {node: score for node, _, _, score in actual} == pytest.approx(
        exact_pagerank(edges), abs=1e-8
    )
    assert [row[:3] for row in actual] == [
        ("a", 4, 7),
        ("b", 3, 3),
        ("c", 2, 3),
        ("end", 0, 1),
        ("start", 5, 0),
    ]


def test_pagerank_handles_dense_graph(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8kb"})
    rng = random.Random(9)
    edges = [
        (f"n{a}", f"n{b}", rng.randrange(1, 1000)) for a in range(50) for b in range(52)
    ]
    scores_df = pagerank(
        table(spark, "source STRING, target STRING, weight BIGINT", edges)
    )
    assert dict(to_sorted_tuples(scores_df.select("node", "score"))) == pytest.approx(
        exact_pagerank(edges), abs=1e-8
    )


def test_airport_importance_matches_exact_pagerank(spark, folder):
    routes_sql = "SELECT origin, destination, count(*) FROM result WHERE origin <> '' AND destination <> '' GROUP BY ALL"
    scores = dict(
        to_sorted_tuples(
            queries.airport_importance(spark, folder).select("airport_code", "score")
        )
    )
    assert scores == pytest.approx(
        exact_pagerank(to_sorted_tuples(expected(folder, "search_clean", routes_sql))),
        abs=1e-8,
    )
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_shortest_paths_and_tie_breaking_are_independent_of_input_size(
    spark, either_size
):
    rng = random.Random(5)
    pairs = {tuple(rng.sample("abcdefghijklmno", 2)) for _ in range(120)}
    edges = [("dense", a, b, float(rng.randrange(1, 9) ** 2)) for a, b in sorted(pairs)]
    edges += [("line", a, b, 1.0) for a, b in pairwise("abcdefgh")] + [
        ("line", "a", "h", 50.0)
    ]
    tied_graph = {
        "sz": 9.0,
        "sc": 2.0,
        "cz": 2.0,
        "sd": 1.0,
        "dz": 3.0,
        "sa": 1.0,
        "ab": 1.0,
        "bz": 2.0,
    }
    edges += [("tied", *endpoints, cost) for endpoints, cost in tied_graph.items()]
    schema = "network STRING, source STRING, target STRING, cost DOUBLE"
    actual = to_sorted_tuples(
        paths.shortest_paths(table(spark, schema, edges), ["network"])
    )
    assert sorted(row[:4] for row in actual) == sorted(edges)
    assert ("line", "a", "h", 50.0, 7.0, "a>b>c>d>e>f>g>h") in actual
    assert ("tied", "s", "z", 9.0, 4.0, "s>c>z") in actual
    assert_shortest_paths(actual)


def test_cheapest_connections_are_shortest_paths_over_median_fares(spark, folder):
    actual = queries.cheapest_connections(spark, folder).toArrow()
    assert_same(
        actual.drop_columns(["best_price", "best_path"]),
        expected(folder, "one_way_legs"),
    )
    assert_shortest_paths(to_sorted_tuples(actual))


@pytest.mark.parametrize(
    ("small_basket", "tile_items", "tile_baskets"),
    [(32, 512, 1024), (3, 16, 1024), (3, 16, 4)],
)
def test_top_similar_items_is_exact_across_tile_sizes(
    spark, monkeypatch, small_basket, tile_items, tile_baskets
):
    monkeypatch.setattr(cooccurrence, "SMALL_BASKET", small_basket)
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", tile_items)
    monkeypatch.setattr(cooccurrence, "TILE_BASKETS", tile_baskets)
    rng = random.Random(11)
    basket_items = [
        (f"b{rng.randrange(70)}", f"i{rng.randrange(25)}") for _ in range(220)
    ]
    basket_items += [
        (f"crawler{index}", f"i{item}")
        for index in range(3)
        for item in rng.sample(range(90), 60)
    ]
    baskets_by_item = defaultdict(set)
    for basket, item in basket_items:
        baskets_by_item[item].add(basket)
    expected_rows = []
    for item, baskets in baskets_by_item.items():
        candidates = sorted(
            (
                -len(baskets & other_baskets) / len(baskets | other_baskets),
                -len(baskets & other_baskets),
                other_item,
            )
            for other_item, other_baskets in baskets_by_item.items()
            if other_item != item and baskets & other_baskets
        )
        expected_rows += [
            (item, rank, other_item, -neg_overlap, -neg_jaccard)
            for rank, (neg_jaccard, neg_overlap, other_item) in enumerate(
                candidates[:4], 1
            )
        ]
    actual_df = cooccurrence.top_similar_items(
        table(spark, "basket STRING, item STRING", basket_items), 4
    )
    assert Counter(to_sorted_tuples(actual_df)) == Counter(expected_rows)
