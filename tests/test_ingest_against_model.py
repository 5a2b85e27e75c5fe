"""The set-based ingest equals applying batches one at a time, on the test tables."""

import pytest
from pyspark.sql import functions as F

from crawlbase.operators.batches import batch_audit, validate_records
from crawlbase.operators.ingest import ingest_records
from crawlbase.operators.purge import purge_failed_urls
from crawlbase.plans import common as C
from crawlbase.sources.tables import read_records, read_snapshot
from tests.conftest import data_root
from tests.model import Model, batches_in_order, reason

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def snapshot_model(tables, folder):
    return Model.from_rows(tables(folder, "crawl_urls"), tables(folder, "crawl_links"),
                           tables(folder, "crawl_redirects"), tables(folder, "crawl_pages"))


def ingested_model(tables, folder):
    m = snapshot_model(tables, folder)
    for _, recs in batches_in_order(tables(folder, "crawl_records")):
        m.apply_batch(recs, recs[0]["submitted_at"])
    return m


def expected_urls(m):
    return sorted((u, r["failed_tries"], r["last_crawled_at"], r["queued"], r["created_at"],
                   m.url_of(r["canonical_url_id"]) if r["canonical_url_id"] is not None else None)
                  for u, r in m.urls.items())


def expected_links(m):
    return sorted(((m.url_of(s), m.url_of(d)) for s, d in m.links), key=repr)


def expected_redirects(m):
    return sorted(((m.url_of(k), m.url_of(v["destination_url_id"]), v["redirect_type"],
                    v["created_at"]) for k, v in m.redirects.items()), key=repr)


def expected_pages(m):
    return sorted(((m.url_of(k), v["title"], v["description"], v["content"], v["icon"],
                    v["metadata"], v["created_at"]) for k, v in m.pages.items()), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def ingested(request, spark, tables):
    folder = request.param
    path = f"{data_root()}/{folder}"
    snap = read_snapshot(spark, path)
    state = C.persist_state(ingest_records(snap, read_records(spark, f"{path}/crawl_records.parquet")),
                            "test-ingest")
    return folder, snap, state, ingested_model(tables, folder)


def test_url_table(ingested):
    folder, snap, state, m = ingested
    got = C.url_table(state).collect()
    rows = sorted((r.url, r.failed_tries, r.last_crawled_at, r.queued, r.created_at,
                   r.canonical_url) for r in got)
    assert rows == expected_urls(m)
    known = {r.url: r.id for r in snap.urls.collect()}
    ids = [r.id for r in got]
    assert len(ids) == len(set(ids))
    for r in got:
        if r.url in known:
            assert r.id == known[r.url]
        else:
            assert r.id >= snap.resolve_next_id()


def test_links(ingested):
    _, _, state, m = ingested
    got = sorted(((r.source_url, r.destination_url) for r in C.link_table(state).collect()), key=repr)
    assert got == expected_links(m)


def test_redirects(ingested):
    _, _, state, m = ingested
    got = sorted((tuple(r) for r in C.redirect_table(state).collect()), key=repr)
    assert got == expected_redirects(m)


def test_pages(ingested):
    _, _, state, m = ingested
    got = sorted((tuple(r) for r in C.page_table(state).collect()), key=repr)
    assert got == expected_pages(m)


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_validation(spark, tables, folder):
    recs = {(r["batch_id"], r["batch_pos"]): r for r in tables(folder, "crawl_records")}
    got = {(r.batch_id, r.batch_pos): r.reason for r in
           validate_records(read_records(spark, f"{data_root()}/{folder}/crawl_records.parquet"))
           .collect()}
    assert got == {k: reason(r) for k, r in recs.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_audit_order(spark, tables, folder):
    audit = batch_audit(read_records(spark, f"{data_root()}/{folder}/crawl_records.parquet")).collect()
    order = [bid for bid, _ in batches_in_order(tables(folder, "crawl_records"))]
    assert [r.batch_id for r in sorted(audit, key=lambda r: r.apply_order)] == order
    assert sorted(r.apply_order for r in audit) == list(range(1, len(order) + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_failure_purge(spark, tables, folder):
    m = snapshot_model(tables, folder)
    reports = sorted({(r["url"], r["failed_tries"], r["reported_at"]) for r in
                      tables(folder, "failure_reports")}, key=lambda r: (r[2], r[1]))
    for url, tries, _ in reports:
        m.apply_report(url, tries)
    path = f"{data_root()}/{folder}"
    snap = read_snapshot(spark, path)
    state = purge_failed_urls(snap, spark.read.parquet(f"{path}/failure_reports.parquet"))
    got = sorted((r.url, r.failed_tries, r.canonical_url_id) for r in state.urls.collect())
    assert got == sorted((u, r["failed_tries"], r["canonical_url_id"]) for u, r in m.urls.items())
    assert sorted(tuple(r) for r in state.links.collect()) == sorted(m.links)
    assert sorted(r.source_url_id for r in state.redirects.collect()) == sorted(m.redirects)
    assert sorted(r.url_id for r in state.pages.collect()) == sorted(m.pages)
