"""Reports on a crawl small enough to work out by hand: before, after an ingest, and after a purge.

The made-up crawl is the circle a -> b -> c -> a. One batch fetches c again and the new page e,
which links nowhere; one failure report then purges a.
"""

import pytest

from crawlbase import schema as S
from crawlbase.plans import common as C
from crawlbase.plans import queries as Q
from tests.test_fixtures import T1, batch, make_state


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    state, _ = make_state(spark, list("abc"), ["ab", "bc", "ca"])
    records = batch(spark, [{"url": "c", "content": "x", "links": ["a"]}, {"url": "e", "content": "y"}], T1, 1)
    tables = {"crawl_urls": state.urls, "crawl_links": state.links, "crawl_redirects": state.redirects,
              "crawl_pages": state.pages, "crawl_records": records,
              "failure_reports": spark.createDataFrame([("a", 5, T1, "one")], S.FAILURES),
              "crawl_payloads": spark.createDataFrame([], S.PAYLOADS),
              "search_queries": spark.createDataFrame([(1, T1, "X x!")], S.QUERIES)}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(report):
    return sorted(map(tuple, report.collect()))


def test_state_after_ingest(spark, crawl):
    counts = Q.crawl_state_counts_after_ingest(spark, crawl).first().asDict()
    assert counts == {"urls": 4, "links": 3, "redirects": 0, "pages": 2, "with_canonical": 0,
                      "never_crawled": 2, "resolved_edges": 3}
    assert rows(Q.ingest_new_url_ids(spark, crawl)) == [(4, "e", T1)]
    assert rows(Q.ingest_then_resolved_links(spark, crawl)) == [("a", "b"), ("b", "c"), ("c", "a")]
    assert rows(Q.crawl_then_frontier(spark, crawl)) == [("a", False, 0, 1), ("b", False, 0, 1)]
    violations = Q.crawl_then_constraint_violations(spark, crawl).collect()
    assert len(violations) == 20 and not any(row["violations"] for row in violations)


def test_ranks(spark, crawl):
    top = Q.top_ranked_urls(spark, crawl).collect()
    assert sorted(row["url"] for row in top) == ["a", "b", "c"]
    assert [row["rank"] for row in top] == pytest.approx([1 / 3] * 3)
    assert Q.ranked_urls_min_rank(spark, crawl).count() == 0
    stats = Q.crawl_then_rank_stats(spark, crawl).first()
    assert (stats["n_urls"], stats["iterations"], stats["ranked"], stats["top_url"]) == (4, 1, 3, "a")
    assert (stats["rank_sum"], stats["top_rank"]) == pytest.approx((0.75, 0.25))


def test_state_after_purge(spark, crawl):
    counts = Q.crawl_state_counts_after_purge(spark, crawl).first()
    assert (counts["urls"], counts["links"], counts["resolved_edges"]) == (2, 1, 1)
    (left,) = Q.purge_then_rank(spark, crawl).collect()
    assert (left["url_id"], left["rank"]) == (3, pytest.approx(0.5))


def test_rank_changes(spark, crawl):
    changes = {row["url"]: (row["old_rank"], row["new_rank"]) for row in Q.crawl_rank_changes(spark, crawl).collect()}
    assert changes == {url: (pytest.approx(1 / 3), pytest.approx(1 / 4)) for url in "abc"}


def test_ids_stay_unique_through_maintenance(spark, crawl):
    moves = spark.createDataFrame([(1, 100), (2, 200)], "old_id long, new_id long")
    state = C.snapshot(spark, crawl)
    got = rows(Q.maintained_then_ingested(state, C.failures(spark, crawl), moves, C.records(spark, crawl)))
    assert [(url, rank) for _, url, rank in sorted(got, key=lambda row: row[1])] == [
        ("a", None), ("b", pytest.approx(1 / 3)), ("c", pytest.approx(1 / 3)), ("e", None)]
    ids = {url: number for number, url, _ in got}
    assert (ids["b"], ids["c"]) == (200, 3)
    assert len(set(ids.values())) == 4 and min(ids["a"], ids["e"]) > 200
