"""The state at past times equals a model that applies one event at a time and stops there."""

import re
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlbase.operators.history import purge_losses, search_then, standing_after, trace_history
from crawlbase.sources.tables import read_failures, read_queries, read_records, read_snapshot
from tests.conftest import data_root
from tests.model import batches_in_order
from tests.test_ingest_against_model import snapshot_model


def events_in_order(tables, folder):
    """``(time, kind, what)``: batches before reports, reports by smaller counter."""
    events = [((recs[0]["submitted_at"], 0, batch, ""), recs) for batch, recs in batches_in_order(tables(folder, "crawl_records"))]
    reports = {(r["reported_at"], 1, r["failed_tries"], r["url"]) for r in tables(folder, "failure_reports") if r["url"] is not None}
    return sorted(events + [(key, None) for key in reports], key=lambda event: event[0])


def apply(model, event):
    key, recs = event
    if recs is None:
        model.apply_report(key[3], key[2])
    else:
        model.apply_batch(recs, key[0])


def lost_with(model, url):
    """What hangs on this URL in the model."""
    own = model.urls[url]["id"]
    return (sum(d == own for _, d in model.links), sum(s == own for s, _ in model.links),
            sum(r["destination_url_id"] == own for r in model.redirects.values()), int(own in model.redirects),
            sum(r["canonical_url_id"] == own and r["id"] != own for r in model.urls.values()), own in model.pages)


def words(page):
    return {t.lower() for field in ("title", "description", "content") for t in re.findall(r"[^\W_]+", page[field] or "")}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def traced(request, spark, tables):
    path = f"{data_root()}/{request.param}"
    return request.param, trace_history(read_snapshot(spark, path), read_records(spark, f"{path}/crawl_records.parquet"),
                                        read_failures(spark, f"{path}/failure_reports.parquet"))


def test_past_states_equal_the_model(traced, tables):
    folder, history = traced
    model, events = snapshot_model(tables, folder), events_in_order(tables, folder)
    stops = {events[k][0][0] for k in (0, len(events) // 3, len(events) // 2, len(events) - 1)}
    for k, event in enumerate(events):
        apply(model, event)
        now = event[0][0]
        if now not in stops or k + 1 < len(events) and events[k + 1][0][0] == now:
            continue
        then = standing_after(F.lit(now).cast("timestamp_ntz"))
        names = {r.id: r.url for r in history.urls.filter(then).collect()}
        assert set(names.values()) == model.urls.keys() and len(names) == len(model.urls)
        name, old = names.get, model.url_of
        assert Counter((name(r.source_url_id), name(r.destination_url_id)) for r in history.links.filter(then).collect()) \
            == Counter((old(s), old(d)) for s, d in model.links)
        assert Counter((name(r.source_url_id), name(r.destination_url_id), r.redirect_type) for r in history.redirects.filter(then).collect()) \
            == Counter((old(s), old(r["destination_url_id"]), r["redirect_type"]) for s, r in model.redirects.items())
        assert Counter((name(r.id), name(r.canonical_url_id)) for r in history.pointers.filter(then).collect()) \
            == Counter((url, old(r["canonical_url_id"])) for url, r in model.urls.items() if r["canonical_url_id"] is not None)
        assert Counter((name(r.url_id), r.title, r.content) for r in history.pages.filter(then).collect()) \
            == Counter((old(k), p["title"], p["content"]) for k, p in model.pages.items())


def test_purge_losses_equal_the_model(traced, tables):
    folder, history = traced
    model, want, before = snapshot_model(tables, folder), {}, {}
    events = events_in_order(tables, folder)
    dying = {}
    for (now, kind, tries, url), _ in events:
        if kind == 1 and tries >= 5:
            dying.setdefault(now, set()).add(url)
    moment = None
    for event in events:
        (now, kind, tries, url), _ = event
        if kind == 1 and moment != now:
            moment, before = now, {u: lost_with(model, u) for u in dying.get(now, ()) if u in model.urls}
        if kind == 1 and tries >= 5 and url in model.urls:
            want[url, now] = before[url]
        apply(model, event)
    assert {(r.url, r.deleted_at): tuple(r)[2:] for r in purge_losses(history).collect()} == want


def test_logged_searches_equal_a_scan_of_past_pages(spark, traced, tables):
    """Ranks are made up for the test: some ids have none, and many tie."""
    folder, history = traced
    model, events = snapshot_model(tables, folder), events_in_order(tables, folder)
    highest = max(model.by_id)
    ranks = {k: 1.0 + k % 5 for k in model.by_id if k % 3}
    rows = sorted(tables(folder, "search_queries"), key=lambda r: r["issued_at"])[::5]
    times, done, want = [event[0][0] for event in events], 0, []
    for row in rows:
        upto = bisect_right(times, row["issued_at"])
        for event in events[done:upto]:
            apply(model, event)
        done = max(done, upto)
        terms = {t.lower() for t in re.findall(r"[^\W_]+", row["query"] or "")}
        found = [(-ranks.get(k, 0) if k <= highest else 0, model.url_of(k) is None, model.url_of(k) or "", k, p["title"])
                 for k, p in model.pages.items() if terms and terms <= words(p)]
        want += [(row["query_id"], place, url or None, title, -rank or None)
                 for place, (rank, _, url, _, title) in enumerate(sorted(found, key=lambda f: f[:4])[:10], 1)]
    asked = read_queries(spark, f"{data_root()}/{folder}/search_queries.parquet").join(
        spark.createDataFrame([(r["query_id"],) for r in rows], "query_id long").distinct(), "query_id", "left_semi")
    got = search_then(history, asked, spark.createDataFrame(list(ranks.items()), "url_id long, rank double")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
