"""Alias chains against following each one step by step."""

import random

import pytest

from crawlbase.operators.alias_chains import alias_chain_ends
from crawlbase.sources.tables import STATE_SCHEMAS, read_snapshot
from crawlbase.state import CrawlState
from tests.conftest import data_root


def walked(ids, redirects, canonicals):
    """Each id's ``(end, hops, circular)``, one step at a time."""
    def onward(k):
        if k not in ids:
            return None
        for target in (redirects.get(k), canonicals.get(k)):
            if target is not None and target != k:
                return target
        return None

    found = {}
    for k in ids:
        seen, at = {}, k
        while at is not None and at not in seen:
            seen[at] = len(seen)
            last, at = at, onward(at)
        if at is None:
            found[k] = (last, seen[last], False)
        else:
            found[k] = (min(each for each, place in seen.items() if place >= seen[at]), seen[at], True)
    return found


def check(state):
    urls = state.urls.collect()
    redirects, canonicals = {}, {}
    for table, rows in ((redirects, [(r.source_url_id, r.destination_url_id) for r in state.redirects.collect()]),
                        (canonicals, [(r.id, r.canonical_url_id) for r in urls])):
        for k, target in rows:
            if target is not None and target != k:
                table[k] = min(target, table.get(k, target))
    want = walked({r.id for r in urls}, redirects, canonicals)
    found = alias_chain_ends(state).collect()
    assert len(found) == len(urls)
    assert {r.url_id: (r.end_id, r.hops, r.circular) for r in found} == want
    return want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_chains(spark, folder):
    check(read_snapshot(spark, f"{data_root()}/{folder}"))


def test_long_chains_and_circles(spark):
    # Pointers made up for the test: a chain of 300, a circle of 37 with a tail of 60, and random ones.
    rng = random.Random(1)
    pointers = {k: k + 1 for k in range(300)} | {k: k + 1 for k in range(1000, 1096)} | {1096: 1060}
    pointers |= {k: rng.randrange(2000, 2100) for k in range(2000, 2080)}
    redirects = {k: t for k, t in pointers.items() if k % 3 == 0}
    ids = pointers.keys() - {150}
    tables = dict.fromkeys(STATE_SCHEMAS, [])
    tables["urls"] = [(k, f"u{k}", 0, None, False, None, pointers[k] if k not in redirects else k) for k in ids]
    tables["redirects"] = [(k, t, 301, None) for k, t in redirects.items()]
    state = CrawlState(**{name: spark.createDataFrame(tables[name], schema) for name, schema in STATE_SCHEMAS.items()})
    want = check(state)
    assert want[0] == (150, 150, False) and want[1000] == (1060, 60, True)
