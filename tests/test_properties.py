"""Random small crawls: set-based ingest and replay equal one-at-a-time application."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import Row

from crawlbase import schema as S
from crawlbase.operators.ingest import ingest_records
from crawlbase.operators.timeline import replay
from crawlbase.plans import common as C
from crawlbase.state import CrawlState
from tests.model import Model
from tests.test_ingest_against_model import (expected_links, expected_pages, expected_redirects,
                                             expected_urls)

URLS = list("abcde")
BASE = dt.datetime(2024, 1, 1)

record = st.fixed_dictionaries({
    "url": st.sampled_from(URLS),
    "old_url": st.one_of(st.none(), st.sampled_from(URLS)),
    "redirect_type": st.sampled_from([None, None, "301", "302"]),
    "canonical_url": st.one_of(st.none(), st.none(), st.sampled_from(URLS)),
    "links": st.one_of(st.none(), st.lists(st.sampled_from(URLS), max_size=4)),
    "content": st.sampled_from(["x", "y", "z"]),
    "title": st.sampled_from([None, "t"]),
})
batch = st.tuples(st.integers(0, 6), st.lists(record, min_size=1, max_size=4))
report = st.tuples(st.integers(0, 6), st.sampled_from(URLS), st.integers(1, 6))


def empty(spark):
    return CrawlState(*[spark.createDataFrame([], s) for s in
                        (S.URLS, S.LINKS, S.REDIRECTS, S.PAGES, S.RANKS)])


def to_records(spark, batches):
    rows = []
    for bid, (t, recs) in enumerate(batches):
        now = BASE + dt.timedelta(hours=t)
        for pos, r in enumerate(recs):
            rows.append(Row(batch_id=bid, batch_pos=pos, submitted_at=now, crawler="c",
                            fetched_at=now, url=r["url"], old_url=r["old_url"], title=r["title"],
                            description=None, content=r["content"], icon=None, metadata=None,
                            links=r["links"], redirect_type=r["redirect_type"],
                            canonical_url=r["canonical_url"]))
    return spark.createDataFrame(rows, S.RECORDS)


def model_records(batches):
    out = []
    for bid, (t, recs) in enumerate(batches):
        now = BASE + dt.timedelta(hours=t)
        out.append(((now, 0, bid), [dict(r, batch_pos=i, description=None, icon=None, metadata=None)
                                     for i, r in enumerate(recs)]))
    return out


def compare(state, m):
    assert sorted((r.url, r.failed_tries, r.last_crawled_at, r.queued, r.created_at, r.canonical_url)
                  for r in C.url_table(state).collect()) == expected_urls(m)
    assert sorted(((r.source_url, r.destination_url) for r in C.link_table(state).collect()),
                  key=repr) == expected_links(m)
    assert sorted((tuple(r) for r in C.redirect_table(state).collect()), key=repr) == \
        expected_redirects(m)
    assert sorted((tuple(r) for r in C.page_table(state).collect()), key=repr) == expected_pages(m)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(batch, min_size=1, max_size=4))
def test_ingest_equals_model(spark, batches):
    state = ingest_records(empty(spark), to_records(spark, batches))
    m = Model.from_rows([], [], [], [])
    for key, recs in sorted(model_records(batches), key=lambda e: e[0]):
        m.apply_batch(recs, key[0])
    compare(state, m)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(batch, min_size=1, max_size=4), st.lists(report, max_size=6))
def test_replay_equals_model(spark, batches, reports):
    rep = spark.createDataFrame(
        [(u, v, BASE + dt.timedelta(hours=t), "c") for t, u, v in reports], S.FAILURES)
    state = replay(empty(spark), to_records(spark, batches), rep)
    m = Model.from_rows([], [], [], [])
    events = [(k, ("batch", recs)) for k, recs in model_records(batches)]
    events += [((BASE + dt.timedelta(hours=t), 1, v), ("report", (u, v)))
               for t, u, v in set(reports)]
    for key, (kind, x) in sorted(events, key=lambda e: (e[0], repr(e[1][1]))):
        if kind == "batch":
            m.apply_batch(x, key[0])
        else:
            m.apply_report(*x)
    compare(state, m)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(batch, min_size=1, max_size=3))
def test_steps_equal_fused(spark, batches):
    from crawlbase.operators.steps import ingest_batch
    records = to_records(spark, batches)
    fused = ingest_records(empty(spark), records)
    state = empty(spark)
    order = sorted(range(len(batches)), key=lambda b: (batches[b][0], b))
    for bid in order:
        rows = records.filter(records.batch_id == bid)
        state = ingest_batch(state, rows, BASE + dt.timedelta(hours=batches[bid][0]))
        state = C.persist_state(state, "test-steps")
    for table in (C.url_table, C.link_table, C.redirect_table, C.page_table):
        a = sorted((tuple(r)[1:] if table is C.url_table else tuple(r) for r in table(state).collect()),
                   key=repr)
        b = sorted((tuple(r)[1:] if table is C.url_table else tuple(r) for r in table(fused).collect()),
                   key=repr)
        assert a == b
