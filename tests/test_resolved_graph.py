"""The stored resolved graph equals a full resolution after every change."""

import random
import tempfile

import pytest

from crawlbase.operators.graph import resolved_links
from crawlbase.operators.resolved_graph import ResolvedGraph, edge_changes, named_changes
from crawlbase.plans import queries as Q
from crawlbase.sources.tables import STATE_SCHEMAS, read_snapshot
from crawlbase.state import CrawlState
from tests.conftest import data_root


def rows(table):
    return sorted((tuple(row) for row in table.collect()), key=repr)


def named_edges(state):
    names = {row.id: row.url for row in state.urls.collect()}
    return {tuple(x for k in edge for x in (names.get(k), None if k in names else k)) for edge in resolved_links(state).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_equals_full_resolution_after_the_replay(spark, folder):
    path = f"{data_root()}/{folder}"
    before, after = read_snapshot(spark, path), Q.replayed_state(spark, path)
    graph = ResolvedGraph(spark, tempfile.mkdtemp(prefix="crawlbase-graph-"))
    graph.create(before)
    assert rows(graph.edges(0)) == rows(resolved_links(before))
    graph.update(before, after, layer=1)
    assert rows(graph.edges(1)) == rows(resolved_links(after))
    old, new = named_edges(before), named_edges(after)
    want = [(*edge, "added") for edge in new - old] + [(*edge, "removed") for edge in old - new]
    assert rows(named_changes(graph.changes(1), before.urls, after.urls)) == sorted(want, key=repr)


def random_state(spark, rng):
    """A small state made up for the test, whose pointers and redirects cross and lead to unknown ids."""
    ids = range(1, 13)
    some = lambda: rng.choice([*ids, 99])
    tables = {"urls": [(k, f"u{k}", 0, None, False, None, some() if rng.random() < 0.4 else None) for k in ids if rng.random() < 0.9],
              "links": list({(some(), some()) for _ in range(30)}),
              "redirects": [(k, some(), 301, None) for k in ids if rng.random() < 0.4], "pages": [], "ranks": []}
    return CrawlState(**{name: spark.createDataFrame(tables[name], schema) for name, schema in STATE_SCHEMAS.items()})


def test_random_changes(spark):
    rng = random.Random(3)
    states = [random_state(spark, rng) for _ in range(4)]
    graph = ResolvedGraph(spark, tempfile.mkdtemp(prefix="crawlbase-graph-"))
    graph.create(states[0])
    for layer in range(1, len(states)):
        graph.update(states[layer - 1], states[layer], layer)
        assert rows(graph.edges(layer)) == rows(resolved_links(states[layer]))
    assert edge_changes(states[0], states[0]).isEmpty()
