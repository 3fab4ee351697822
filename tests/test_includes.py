"""Tests for include graph traversal on long chains, cycles and hubs."""

import random

import pytest

from slowspot import schemas
from slowspot.operators import graph, includes
from tests import brute_force
from tests.builders import make_df, notebook, result, collect_rows

SIZE = 60
GRAPHS = {
    "chain": [(n, n + 1) for n in range(SIZE - 1)],
    "ring": [(n, (n + 1) % 33) for n in range(33)],
    "hub that includes itself": [(n, 0) for n in range(SIZE)] + [(0, 1), (1, 2)],
    "random": [tuple(random.Random(n).choices(range(SIZE), k=2)) for n in range(80)],
}


@pytest.fixture(params=GRAPHS)
def case(request, spark):
    """Return a graph's inventory, results, node scores and shortest distances from each node."""
    paths = [f"/n{n}" for n in range(SIZE)]
    edges = [(paths[source], paths[target]) for source, target in GRAPHS[request.param]]
    scores = {path: random.Random(path).randrange(-1, 9) for path in paths[5:]} | {
        paths[-1]: 9
    }
    sources = {
        path: "".join(
            f"# MAGIC %run {target}\n" for source, target in edges if source == path
        )
        for path in paths
    }
    return (
        make_df(
            spark, schemas.INVENTORY, (notebook(*item) for item in sources.items())
        ),
        make_df(spark, schemas.RESULTS, (result(*item) for item in scores.items())),
        scores,
        {path: brute_force.distances_from(path, edges) for path in paths},
    )


def test_inherited_severity_matches_brute_force(case):
    inventory, results, scores, distances_by_path = case
    expected = []
    for path, distances in distances_by_path.items():
        source = min(
            distances, key=lambda node: (-scores.get(node, 0), node != path, node)
        )
        expected.append((path, scores.get(path, 0), scores.get(source, 0), source))
    assert collect_rows(includes.inherited_severity(inventory, results)) == sorted(
        expected, key=repr
    )


def test_reach_matches_brute_force(case):
    inventory, results, scores, distances_by_path = case
    expected = []
    for path in distances_by_path:
        if hops := [
            distances[path]
            for distances in distances_by_path.values()
            if distances.get(path)
        ]:
            expected.append(
                (path, hops.count(1), len(hops), max(hops), scores.get(path))
            )
    assert collect_rows(includes.include_reach(inventory, results)) == sorted(
        expected, key=repr
    )


@pytest.fixture
def written(monkeypatch):
    """Record the label and row count of each table materialized during graph traversal."""
    writes = []
    original_materialize = graph.materialize

    def materialize_and_record(df, label):
        materialized_df = original_materialize(df, label)
        writes.append((label, materialized_df.count()))
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_and_record)
    return writes


@pytest.fixture
def chain(spark):
    return spark.range(1000).selectExpr("id AS source", "id + 1 AS target")


def test_shortest_distances_uses_path_doubling_and_writes_each_pair_once(
    spark, chain, written
):
    origins_df = spark.range(1).selectExpr("id AS origin", "id AS node")
    assert (
        graph.shortest_distances(chain, origins_df).filter("node = distance").count()
        == 1001
    )
    rows_per_pass = [row_count for label, row_count in written if label == "pairs"]
    assert len(rows_per_pass) == 10 and sum(rows_per_pass) == 1000


@pytest.mark.parametrize(("two_way", "most_passes"), [(False, 12), (True, 28)])
def test_pass_count_is_logarithmic_in_chain_length(
    spark, chain, written, two_way, most_passes
):
    edges = chain.union(chain.select("target", "source")) if two_way else chain
    labels = spark.range(1001).selectExpr(
        "id AS node", "id % 1000 - id div 1000 AS label"
    )
    assert (
        graph.min_reachable_labels(edges, labels).filter("label = -1").count() == 1001
    )
    setup_write_count = 2
    assert len(written) - setup_write_count <= most_passes


def test_components_match_brute_force(spark):
    edges = GRAPHS["random"][:45]
    undirected_edges = edges + [(target, source) for source, target in edges]
    component_ids = {
        node: min(brute_force.distances_from(node, undirected_edges))
        for node, _ in undirected_edges
    }
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert sorted(components_df.collect()) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
