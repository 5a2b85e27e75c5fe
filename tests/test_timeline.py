"""Replaying batches and failure reports in time order equals doing it one event at a time."""

import pytest

from crawlbase.operators.timeline import replay
from crawlbase.plans import common as C
from crawlbase.sources.tables import read_failures, read_records, read_snapshot
from tests.conftest import data_root
from tests.model import batches_in_order
from tests.test_ingest_against_model import (expected_links, expected_pages, expected_redirects,
                                             expected_urls, snapshot_model)


def replayed_model(tables, folder):
    m = snapshot_model(tables, folder)
    events = [((recs[0]["submitted_at"], 0, bid), ("batch", recs))
              for bid, recs in batches_in_order(tables(folder, "crawl_records"))]
    reports = {(r["url"], r["failed_tries"], r["reported_at"]) for r in tables(folder, "failure_reports")}
    events += [((t, 1, v), ("report", (u, v))) for u, v, t in reports]
    for _, (kind, x) in sorted(events, key=lambda e: (e[0], repr(e[1][1]) if e[1][0] == "report" else "")):
        if kind == "batch":
            m.apply_batch(x, x[0]["submitted_at"])
        else:
            m.apply_report(*x)
    return m


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def replayed(request, spark, tables):
    folder = request.param
    path = f"{data_root()}/{folder}"
    state = replay(read_snapshot(spark, path), read_records(spark, f"{path}/crawl_records.parquet"),
                   read_failures(spark, f"{path}/failure_reports.parquet"))
    return C.persist_state(state, "test-replay"), replayed_model(tables, folder), \
        read_snapshot(spark, path)


def test_urls(replayed):
    state, m, snap = replayed
    got = C.url_table(state).collect()
    assert sorted((r.url, r.failed_tries, r.last_crawled_at, r.queued, r.created_at, r.canonical_url)
                  for r in got) == expected_urls(m)
    ids = [r.id for r in got]
    assert len(ids) == len(set(ids))
    known = {r.url: r.id for r in snap.urls.collect()}
    for r in got:
        if m.urls[r.url]["id"] in m.by_id and r.url in known and m.urls[r.url]["id"] == known[r.url]:
            assert r.id == known[r.url]


def test_links(replayed):
    state, m, _ = replayed
    assert sorted(((r.source_url, r.destination_url) for r in C.link_table(state).collect()),
                  key=repr) == expected_links(m)


def test_redirects(replayed):
    state, m, _ = replayed
    assert sorted((tuple(r) for r in C.redirect_table(state).collect()), key=repr) == \
        expected_redirects(m)


def test_pages(replayed):
    state, m, _ = replayed
    assert sorted((tuple(r) for r in C.page_table(state).collect()), key=repr) == expected_pages(m)
