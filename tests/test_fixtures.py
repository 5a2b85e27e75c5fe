"""Small hand-built crawls with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import Row, functions as F

from crawlbase import schema as S
from crawlbase.operators.graph import resolved_links
from crawlbase.operators.ingest import ingest_records
from crawlbase.operators.pagerank import pagerank
from crawlbase.operators.purge import purge_failed_urls
from crawlbase.operators.remap import RemapRefused, remap_url_ids
from crawlbase.state import CrawlState

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 1, 2)


def make_state(spark, urls, links=(), redirects=(), canon=None, pages=()):
    """URLs named by letters get ids 1, 2, ... in the given order."""
    canon = canon or {}
    ids = {u: i + 1 for i, u in enumerate(urls)}
    u_rows = [Row(id=ids[u], url=u, failed_tries=0, last_crawled_at=None, queued=False,
                  created_at=T1, canonical_url_id=ids.get(canon.get(u))) for u in urls]
    return CrawlState(
        urls=spark.createDataFrame(u_rows, S.URLS),
        links=spark.createDataFrame([(ids[a], ids[b]) for a, b in links], S.LINKS),
        redirects=spark.createDataFrame([(ids[a], ids[b], 301, T1) for a, b in redirects],
                                        S.REDIRECTS),
        pages=spark.createDataFrame(list(pages), S.PAGES),
        ranks=spark.createDataFrame([], S.RANKS)), ids


def ranks_by_url(run, ids):
    names = {v: k for k, v in ids.items()}
    return {names[r.url_id]: r.rank for r in run.ranks.collect()}


@pytest.mark.parametrize("urls,edges,params,iterations,expected", [
    ("abc", ["ab", "bc", "ca"], {}, 1, {"a": 1 / 3, "b": 1 / 3, "c": 1 / 3}),
    ("abc", ["ab", "bc"], {}, 1, {"b": 1 / 3, "c": 1 / 3}),
    ("abc", ["ab", "ba", "ca"], {}, 55, {"a": 0.333377077, "b": 0.333333333}),
    ("abc", ["ab", "ba", "bc"], {}, 16, {"a": 0.111610316, "b": 0.144868769, "c": 0.111610316}),
    ("abcd", ["ab", "ba"], {}, 1, {"a": 0.25, "b": 0.25}),
    ("a", ["aa"], {}, 1, {"a": 1.0}),
    ("abc", ["ab"], {"max_iterations": 0}, 0, {"a": 1 / 3, "b": 1 / 3, "c": 1 / 3}),
    ("abc", ["ab", "ac"], {}, 2, {}),
])
def test_pagerank_cases(spark, urls, edges, params, iterations, expected):
    state, ids = make_state(spark, list(urls), [tuple(e) for e in edges])
    run = pagerank(state, **params)
    assert run.iterations == iterations
    got = ranks_by_url(run, ids)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_pagerank_empty_step_stops_with_null_delta(spark):
    state, _ = make_state(spark, list("abc"), [("a", "b"), ("a", "c")])
    run = pagerank(state)
    assert run.delta is None and run.ranks.count() == 0


def test_pagerank_no_urls(spark):
    state, _ = make_state(spark, [])
    run = pagerank(state)
    assert run.iterations == 0 and run.ranks.count() == 0


@pytest.mark.parametrize("links,redirects,canon,edge", [
    (["sd"], [], {"d": "k"}, ("s", "k")),
    (["sd"], ["dr"], {"d": "k"}, ("s", "r")),
    (["sd"], ["dr"], {"r": "k"}, ("s", "k")),
    (["sd"], ["dr", "rq"], {}, ("s", "r")),
    (["sd"], [], {"d": "k", "k": "j"}, ("s", "k")),
    (["sd"], ["sr"], {}, ("s", "d")),
    (["sd"], [], {"s": "d"}, ("d", "d")),
])
def test_resolution_cases(spark, links, redirects, canon, edge):
    state, ids = make_state(spark, list("sdrkqj"), [tuple(l) for l in links],
                            [tuple(r) for r in redirects], canon)
    names = {v: k for k, v in ids.items()}
    got = [(names[r.source_url_id], names[r.destination_url_id])
           for r in resolved_links(state).collect()]
    assert got == [edge]


def batch(spark, rows, now, batch_id):
    fields = ["url", "old_url", "title", "description", "content", "icon", "metadata", "links",
              "redirect_type", "canonical_url"]
    recs = [Row(batch_id=batch_id, batch_pos=i, submitted_at=now, crawler="c", fetched_at=now,
                **{f: r.get(f) for f in fields}) for i, r in enumerate(rows)]
    return spark.createDataFrame(recs, S.RECORDS)


BATCH1 = [
    {"url": "a", "content": "A1", "title": "T", "links": ["b", "b", "o", "x"]},
    {"url": "b", "content": "B1", "old_url": "o", "redirect_type": "301", "links": ["a", "m"]},
    {"url": "m", "content": "M1", "canonical_url": "c", "links": ["a", "c"]},
    {"url": "a", "content": "A-dup", "old_url": "z", "redirect_type": "302", "links": ["y"]},
]
BATCH2 = [
    {"url": "a", "content": "A2", "links": ["o", "m"]},
    {"url": "o", "content": "O2", "links": []},
    {"url": "m", "content": "M2"},
    {"url": "b", "content": "B2", "canonical_url": "a", "old_url": "p", "redirect_type": "308",
     "links": ["a"]},
]


def empty_state(spark):
    return CrawlState(*[spark.createDataFrame([], s) for s in
                        (S.URLS, S.LINKS, S.REDIRECTS, S.PAGES, S.RANKS)])


def view(state):
    urls = {r.id: r for r in state.urls.collect()}
    name = lambda i: urls[i].url
    return {
        "urls": sorted(r.url for r in urls.values()),
        "crawled": {r.url: r.last_crawled_at for r in urls.values()},
        "canon": {r.url: name(r.canonical_url_id) for r in urls.values() if r.canonical_url_id},
        "links": sorted(name(a) + name(b) for a, b in state.links.collect()),
        "redirects": sorted((name(r.source_url_id), name(r.destination_url_id), r.redirect_type,
                             r.created_at) for r in state.redirects.collect()),
        "pages": {name(p.url_id): (p.content, p.title, p.created_at) for p in state.pages.collect()},
        "resolved": sorted(name(a) + name(b) for a, b in resolved_links(state).collect()),
    }


def test_two_batches(spark):
    s1 = ingest_records(empty_state(spark), batch(spark, BATCH1, T1, 1))
    v1 = view(s1)
    assert v1["urls"] == list("abcmox")
    assert v1["crawled"] == {"a": T1, "b": T1, "c": T1, "m": T1, "o": T1, "x": None}
    assert v1["canon"] == {"m": "c"}
    assert v1["links"] == ["ab", "ao", "ax", "ba", "bm", "ma", "mc"]
    assert v1["redirects"] == [("o", "b", 301, T1)]
    assert v1["pages"] == {"a": ("A1", "T", T1), "b": ("B1", None, T1), "c": ("M1", None, T1)}
    assert v1["resolved"] == ["ab", "ax", "ba", "bc", "ca", "cc"]
    run = pagerank(s1)
    assert run.iterations == 20
    names = {r.id: r.url for r in s1.urls.collect()}
    got = {names[r.url_id]: r.rank for r in run.ranks.collect()}
    assert got == pytest.approx({"a": 0.090389515, "c": 0.090389515, "b": 0.063426491,
                                 "x": 0.063426491}, abs=1e-9)

    s2 = ingest_records(s1, batch(spark, BATCH2, T2, 2))
    v2 = view(s2)
    assert v2["urls"] == list("abcmopx")
    assert v2["crawled"]["x"] is None and v2["crawled"]["c"] == T1
    assert all(v2["crawled"][u] == T2 for u in "abmop")
    assert v2["canon"] == {"b": "a"}
    assert v2["links"] == ["am", "ao", "ba"]
    assert v2["redirects"] == [("p", "b", 308, T2)]
    assert v2["pages"] == {"a": ("A2", None, T1), "b": ("B1", None, T1), "c": ("M1", None, T1),
                           "m": ("M2", None, T2), "o": ("O2", None, T2)}
    assert v2["resolved"] == ["aa", "am", "ao"]
    run = pagerank(s2)
    assert run.iterations == 8
    names = {r.id: r.url for r in s2.urls.collect()}
    got = {names[r.url_id]: r.rank for r in run.ranks.collect()}
    assert got == pytest.approx({"a": 0.029905024, "m": 0.029905024, "o": 0.029905024}, abs=1e-9)


@pytest.mark.parametrize("rows,expected", [
    ([[{"url": "b", "content": "x", "old_url": "a", "redirect_type": "301"},
       {"url": "a", "content": "y"}]], []),
    ([[{"url": "a", "content": "x", "old_url": "a", "redirect_type": "301"}]], []),
    ([[{"url": "b", "content": "x", "old_url": "a"}]], []),
    ([[{"url": "b", "content": "x", "old_url": "a", "redirect_type": "301"},
       {"url": "c", "content": "x", "old_url": "a", "redirect_type": "302"}]], [("a", "b", 301, T1)]),
    ([[{"url": "b", "content": "x", "old_url": "a", "redirect_type": "301"}],
      [{"url": "c", "content": "x", "old_url": "a", "redirect_type": "302"}]], [("a", "c", 302, T1)]),
])
def test_redirect_cases(spark, rows, expected):
    state = empty_state(spark)
    for i, b in enumerate(rows):
        state = ingest_records(state, batch(spark, b, [T1, T2][i], i))
    assert view(state)["redirects"] == expected


def test_purge_cases(spark):
    s1 = ingest_records(empty_state(spark), batch(spark, BATCH1, T1, 1))
    reports = spark.createDataFrame([("b", 5, T2, "c"), ("c", 6, T2, "c"), ("x", 4, T2, "c")],
                                    S.FAILURES)
    v = view(purge_failed_urls(s1, reports))
    assert v["urls"] == list("amox")
    assert v["links"] == ["ao", "ax", "ma"]
    assert v["redirects"] == []
    assert list(v["pages"]) == ["a"]
    assert v["canon"] == {}


def test_purged_url_returns_with_new_id(spark):
    s1 = ingest_records(empty_state(spark), batch(spark, BATCH1, T1, 1))
    old_x = [r.id for r in s1.urls.collect() if r.url == "x"][0]
    reports = spark.createDataFrame([("x", 5, T2, "c")], S.FAILURES)
    s2 = purge_failed_urls(s1, reports)
    s3 = ingest_records(s2, batch(spark, [{"url": "q", "content": "Q", "links": ["x"]}], T2, 9))
    new_x = [r.id for r in s3.urls.collect() if r.url == "x"][0]
    assert new_x != old_x


def test_stored_over_threshold_not_purged_without_update(spark):
    s1 = ingest_records(empty_state(spark), batch(spark, BATCH1, T1, 1))
    s1 = s1.with_tables(urls=s1.urls.withColumn(
        "failed_tries", F.when(F.col("url") == "x", F.lit(5)).otherwise(F.col("failed_tries"))
        .cast("short")))
    reports = spark.createDataFrame([("a", 1, T2, "c")], S.FAILURES)
    assert len(view(purge_failed_urls(s1, reports))["urls"]) == 6


def test_remap(spark):
    s1 = ingest_records(empty_state(spark), batch(spark, BATCH1, T1, 1))
    ids = {r.url: r.id for r in s1.urls.collect()}
    mapping = spark.createDataFrame([(ids["a"], 1000)], "old_id long, new_id long")
    moved = remap_url_ids(s1, mapping)
    assert view(moved)["links"] == view(s1)["links"]
    assert 1000 in {r.url_id for r in moved.pages.collect()}
    for target in ("b", "c"):
        bad = spark.createDataFrame([(ids[target], 1000)], "old_id long, new_id long")
        with pytest.raises(RemapRefused):
            remap_url_ids(s1, bad)


def test_pagerank_salting_hot_sources_changes_nothing(spark):
    s1 = ingest_records(empty_state(spark), batch(spark, BATCH1, T1, 1))
    plain = {r.url_id: r.rank for r in pagerank(s1).ranks.collect()}
    salted_run = pagerank(s1, hot_degree=0)
    salted = {r.url_id: r.rank for r in salted_run.ranks.collect()}
    assert salted_run.iterations == 20
    assert salted.keys() == plain.keys()
    for k in plain:
        assert salted[k] == pytest.approx(plain[k], abs=1e-12)


def test_alias_chains(spark):
    from crawlbase.operators.graph import canonical_chains, redirect_chains
    # a -> b -> c is a canonical chain; d points at itself; e points at a self-canonical d.
    state, ids = make_state(spark, list("abcdef"), redirects=[("a", "b"), ("b", "c"), ("e", "f")],
                            canon={"a": "b", "b": "c", "d": "d", "e": "d"})
    names = {v: k for k, v in ids.items()}
    chains = [(names[r.url_id], names[r.canonical_url_id], names[r.next_url_id])
              for r in canonical_chains(state.urls).collect()]
    assert chains == [("a", "b", "c")]
    hops = [(names[r.source_url_id], names[r.hop_url_id], names[r.final_url_id])
            for r in redirect_chains(state).collect()]
    assert hops == [("a", "b", "c")]
    dangling = state.urls.withColumn("canonical_url_id",
                                     F.when(F.col("url") == "f", F.lit(999)).otherwise(F.col("canonical_url_id")))
    assert {names[r.url_id] for r in canonical_chains(dangling).collect()} == {"a"}
