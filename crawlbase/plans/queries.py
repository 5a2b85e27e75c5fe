"""The library's jobs, each a function of a SparkSession and a folder of tables.

The folder holds the exported crawl state (``crawl_urls``, ``crawl_links``,
``crawl_redirects``, ``crawl_pages``) and the feeds that change it
(``crawl_records``, ``crawl_payloads``, ``failure_reports``,
``search_queries``), one Parquet table each. Jobs that change the state write
the new tables to a fresh folder under ``spark.checkpoint.dir`` and answer
from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crawlbase.operators import alias_chains as A
from crawlbase.operators import batches as B
from crawlbase.operators import graph as G
from crawlbase.operators import history as H
from crawlbase.operators import integrity as I
from crawlbase.operators import lookups as L
from crawlbase.operators import pagerank as PR
from crawlbase.operators import phrases as PH
from crawlbase.operators import purge as P
from crawlbase.operators import remap as R
from crawlbase.operators import resolved_graph as RG
from crawlbase.operators import spelling as SP
from crawlbase.operators import text_index as X
from crawlbase.functions.rules import significant
from crawlbase.operators.ingest import ingest_records
from crawlbase.plans import common as C
from crawlbase.session import new_output_dir
from crawlbase.sources.tables import publish_page_rank
from crawlbase.state import CrawlState


# ---------------------------------------------------------------- snapshot reads

def crawl_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the snapshot: rows per table, canonical pointers, never crawled, resolved edges."""
    return C.state_counts(C.snapshot(spark, folder))


def resolved_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The stored links rewritten one hop through canonicals and redirects."""
    return G.resolved_links(C.snapshot(spark, folder))


def resolved_out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct resolved edges per source."""
    return G.outgoing_links(G.resolved_links(C.snapshot(spark, folder)))


def url_resolution_map(spark: SparkSession, folder: str) -> DataFrame:
    """For every URL, the id it counts as when a link leaves it and when one reaches it."""
    return G.url_resolution_map(C.snapshot(spark, folder))


def never_crawled_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Never-crawled URLs with their stored inbound link counts, to feed the crawl queue."""
    return L.never_crawled_frontier(C.snapshot(spark, folder))


def canonical_alias_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL named as a canonical: how many URLs point to it."""
    return L.canonical_alias_counts(C.snapshot(spark, folder).urls)


def pending_purge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """URLs at or over the failure threshold that no update has purged yet."""
    return L.pending_purge(C.snapshot(spark, folder).urls)


def state_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of keys, references, NOT NULL columns and length limits in the snapshot."""
    return I.constraint_violations(C.snapshot(spark, folder))


def dangling_reference_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot row that refers to a URL id the URL table lacks."""
    return I.dangling_references(C.snapshot(spark, folder))


# ---------------------------------------------------------------- lookups by failing URL

def url_record_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records of the URLs crawlers report as failing."""
    return L.lookup_records(C.snapshot(spark, folder), C.failures(spark, folder))


def url_backlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages linking to each URL reported as failing."""
    return L.lookup_backlinks(C.snapshot(spark, folder), C.failures(spark, folder))


def url_outlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored links leaving each URL reported as failing."""
    return L.lookup_outlinks(C.snapshot(spark, folder), C.failures(spark, folder))


def canonical_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """URLs declaring a failing URL as their canonical."""
    return L.lookup_aliases(C.snapshot(spark, folder), C.failures(spark, folder))


def url_redirect_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Redirects leaving or reaching each URL reported as failing."""
    return L.lookup_redirects(C.snapshot(spark, folder), C.failures(spark, folder))


# ---------------------------------------------------------------- PageRank

def _published(state: CrawlState, **params) -> tuple:
    run = PR.pagerank(state, **params)
    return run, C.persist_ranks(publish_page_rank(state, run.ranks))


def pagerank_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute PageRank from scratch and publish it as the whole new rank table."""
    _, state = _published(C.snapshot(spark, folder))
    return state.ranks


def pagerank_capped_5(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank with at most five steps, as a quick refresh."""
    _, state = _published(C.snapshot(spark, folder), max_iterations=5)
    return state.ranks


def pagerank_custom_params(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank with damping 0.9, threshold 0.000001 and at most 200 steps."""
    _, state = _published(C.snapshot(spark, folder), d=0.9, epsilon=0.000001,
                          max_iterations=200)
    return state.ranks


def pagerank_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row summarising the default run: size, steps, delta, ranked, sum, top URL."""
    run = PR.pagerank(C.snapshot(spark, folder))
    return PR.run_statistics(spark, run)


def pagerank_iteration_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Delta, vector size and rank sum after every step of the default run."""
    run = PR.pagerank(C.snapshot(spark, folder))
    return PR.trace_frame(spark, run)


def top_ranked_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-ranked URLs, best first."""
    state = C.snapshot(spark, folder)
    run = PR.pagerank(state)
    return PR.top_ranked(run.ranks, state.urls, 10)


def ranked_urls_min_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL ranked at least twice the uniform share 1/N."""
    state = C.snapshot(spark, folder)
    run = PR.pagerank(state)
    if run.n_urls == 0:
        return spark.createDataFrame([], "url_id long, url string, rank double")
    best = run.ranks.filter(F.col("rank") >= F.lit(2.0 / run.n_urls))
    return C.name_ids(best, state.urls, "url_id", "url").select("url_id", "url", "rank")


def top_ranked_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-ranked URLs with the title of the page stored under each."""
    state = C.snapshot(spark, folder)
    run = PR.pagerank(state)
    top = PR.top_ranked(run.ranks, state.urls, 10)
    titles = state.pages.select("url_id", "title")
    return top.join(titles, "url_id", "left").select("position", "url_id", "url", "rank", "title")


# ---------------------------------------------------------------- batches

def validate_crawl_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched record with the first validity rule it breaks."""
    return B.validate_records(C.records(spark, folder))


def batch_dedupe_winners(spark: SparkSession, folder: str) -> DataFrame:
    """The record per batch and URL that ingest uses: the lowest batch position."""
    return B.dedupe_winners(C.records(spark, folder)).select("batch_id", "url", "batch_pos")


def crawl_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: arrival order, size, distinct URLs and whether ingest applies it."""
    return B.batch_audit(C.records(spark, folder))


def crawl_ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The records of refused batches, with the reason each (if any) breaks a rule.

    The refused records are written to a quarantine table first.
    """
    refused = B.refused_records(C.records(spark, folder))
    path = new_output_dir(spark, "quarantine")
    refused.write.parquet(path)
    return spark.read.parquet(path)


def link_target_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Link targets the snapshot does not know yet, when first seen and by how many pages."""
    return B.link_target_discovery(C.records(spark, folder), C.snapshot(spark, folder).urls)


# ---------------------------------------------------------------- ingest

def ingested_state(spark: SparkSession, folder: str) -> CrawlState:
    """The snapshot with every valid batch merged in order, written to a new folder."""
    merged = ingest_records(C.snapshot(spark, folder), C.records(spark, folder))
    return C.persist_state(merged, "ingested")


def crawl_ingest_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The URL table after merging all fetched batches."""
    return C.url_table(ingested_state(spark, folder))


def crawl_ingest_links(spark: SparkSession, folder: str) -> DataFrame:
    """The link table after merging all fetched batches, as URL strings."""
    return C.link_table(ingested_state(spark, folder))


def crawl_ingest_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """The redirect table after merging all fetched batches, as URL strings."""
    return C.redirect_table(ingested_state(spark, folder))


def crawl_ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The page table after merging all fetched batches."""
    return C.page_table(ingested_state(spark, folder))


def ingest_new_url_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ids handed to URLs first seen by the ingest, in the order they were given."""
    snap = C.snapshot(spark, folder)
    state = ingested_state(spark, folder)
    return (state.urls.join(snap.urls.select("url"), "url", "left_anti")
            .select("id", "url", "created_at"))


def crawl_state_counts_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the state after merging all fetched batches."""
    return C.state_counts(ingested_state(spark, folder))


def ingest_then_resolved_links(spark: SparkSession, folder: str) -> DataFrame:
    """The resolved link graph of the merged state, as URL strings."""
    state = ingested_state(spark, folder)
    return C.link_table(state, G.resolved_links(state))


def crawl_then_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint breaches of the merged state."""
    return I.constraint_violations(ingested_state(spark, folder))


def crawl_then_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """URLs still never crawled after the merge, with their stored inbound links."""
    return L.never_crawled_frontier(ingested_state(spark, folder)).select(
        "url", "queued", "failed_tries", "inbound_links")


def _crawl_then_rank(spark: SparkSession, folder: str):
    state = ingested_state(spark, folder)
    run, published = _published(state)
    return published, run


def crawl_then_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the merged state, keyed by URL string (or the id of an unknown URL)."""
    state, _ = _crawl_then_rank(spark, folder)
    return C.rank_table(state, state.ranks)


def _top_by_url(ranked: DataFrame, k: int) -> DataFrame:
    from pyspark.sql import Window
    best = ranked.orderBy(F.desc(PR.rank_key()), F.asc_nulls_last("url"), F.asc("missing_id")).limit(k)
    w = Window.orderBy(F.desc(PR.rank_key()), F.asc_nulls_last("url"), F.asc("missing_id"))
    return best.withColumn("position", F.row_number().over(w).cast("int")) \
        .select("position", "url", "missing_id", "rank")


def crawl_then_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-ranked URLs after merging all fetched batches."""
    state, _ = _crawl_then_rank(spark, folder)
    return _top_by_url(C.rank_table(state, state.ranks), 10)


def crawl_then_rank_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the PageRank run that follows the merge."""
    state, run = _crawl_then_rank(spark, folder)
    top = _top_by_url(C.rank_table(state, state.ranks), 1).collect()
    stats = PR.run_statistics(spark, run).first()
    row = (stats["n_urls"], stats["iterations"], stats["delta"], stats["ranked"],
           stats["rank_sum"], top[0]["url"] if top else None, top[0]["rank"] if top else None)
    return spark.createDataFrame([row], "n_urls long, iterations int, delta double, ranked long, "
                                        "rank_sum double, top_url string, top_rank double")


def crawl_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL's published rank before all fetched batches are merged, and after."""
    _, before = _published(C.snapshot(spark, folder))
    merged = C.persist_state(ingest_records(before, C.records(spark, folder)), "ingested")
    _, after = _published(merged)
    changes = (before.ranks.withColumnRenamed("rank", "old_rank")
               .join(after.ranks.withColumnRenamed("rank", "new_rank"), "url_id", "full"))
    return C.rank_table(after, changes, "old_rank", "new_rank")


# ---------------------------------------------------------------- purge

def purged_state(spark: SparkSession, folder: str) -> CrawlState:
    """The snapshot after applying the failure reports, written to a new folder."""
    state = P.purge_failed_urls(C.snapshot(spark, folder), C.failures(spark, folder))
    return C.persist_state(state, "purged")


def failure_purge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving URLs after the failure-report purge."""
    return purged_state(spark, folder).urls


def failure_purge_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links left after the purge removed dead URLs."""
    return purged_state(spark, folder).links


def failure_purge_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Redirects left after the purge removed dead URLs."""
    return purged_state(spark, folder).redirects


def failure_purge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages left after the purge removed dead URLs."""
    return purged_state(spark, folder).pages


def crawl_state_counts_after_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the state after the failure-report purge."""
    return C.state_counts(purged_state(spark, folder))


def purge_then_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of what is left after the purge, published as the new rank table."""
    _, state = _published(purged_state(spark, folder))
    return state.ranks


def published_ranks_after_purge(spark: SparkSession, folder: str) -> DataFrame:
    """The ranks published before a purge that survive it, unchanged."""
    _, state = _published(C.snapshot(spark, folder))
    return C.persist_ranks(P.purge_failed_urls(state, C.failures(spark, folder))).ranks


# ---------------------------------------------------------------- full-text index


def phrase_search_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most relevant pages that hold the words of each search query side by side."""
    return PH.phrase_search(C.snapshot(spark, folder).pages, C.search_queries(spark, folder))


# ---------------------------------------------------------------- raw JSON payloads


# ---------------------------------------------------------------- streams


# ---------------------------------------------------------------- timeline

def replayed_state(spark: SparkSession, folder: str) -> CrawlState:
    """The snapshot after batches and failure reports are replayed in time order."""
    from crawlbase.operators.timeline import replay
    state = replay(C.snapshot(spark, folder), C.records(spark, folder), C.failures(spark, folder))
    return C.persist_state(state, "replayed")


def crawl_timeline_replay_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The URL table after replaying fetched batches and failure reports in time order."""
    return C.url_table(replayed_state(spark, folder))


def crawl_timeline_replay_links(spark: SparkSession, folder: str) -> DataFrame:
    """The link table after the replay, as URL strings."""
    return C.link_table(replayed_state(spark, folder))


def crawl_timeline_replay_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """The redirect table after the replay, as URL strings."""
    return C.redirect_table(replayed_state(spark, folder))


def crawl_timeline_replay_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The page table after the replay."""
    return C.page_table(replayed_state(spark, folder))


def crawl_timeline_replay_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the replayed state, published as the whole new rank table."""
    _, published = _published(replayed_state(spark, folder))
    return C.rank_table(published, published.ranks)


def purge_losses(spark: SparkSession, folder: str) -> DataFrame:
    """What the crawl state lost with every URL that the replay deletes, at the moment of its deletion."""
    return H.purge_losses(H.trace_history(C.snapshot(spark, folder), C.records(spark, folder), C.failures(spark, folder)))


def search_log_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What each logged query found when it was issued: ten pages by the ranks published for the snapshot."""
    state = C.snapshot(spark, folder)
    history = H.trace_history(state, C.records(spark, folder), C.failures(spark, folder))
    _, published = _published(state)
    return H.search_then(history, C.search_queries(spark, folder), published.ranks)


def text_index_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting that the replay changes in the stored full-text index of the snapshot."""
    before = C.snapshot(spark, folder)
    index = X.TextIndex(spark, new_output_dir(spark, "text-index"))
    index.update(before.pages)
    after = replayed_state(spark, folder)
    layer = index.update(*X.page_changes(before.pages, after.pages))
    return X.posting_changes(index, layer, before.urls, after.urls)


def resolved_graph_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge of the resolved link graph that the replay adds or removes."""
    before, graph = C.snapshot(spark, folder), RG.ResolvedGraph(spark, new_output_dir(spark, "resolved-graph"))
    graph.create(before)
    after = replayed_state(spark, folder)
    graph.update(before, after, layer=1)
    return RG.named_changes(graph.changes(1), before.urls, after.urls)


# ---------------------------------------------------------------- maintenance

def maintained_then_ingested(state: CrawlState, reports: DataFrame, moves: DataFrame,
                             records: DataFrame) -> DataFrame:
    """``(id, url, rank)`` after publishing ranks, purging, moving ids and merging batches, in this order.

    ``moves`` holds the requested ``(old_id, new_id)``; only those of URLs that outlive the purge and
    that no redirect or canonical pointer uses are carried out. Ranks stay as published.
    """
    _, state = _published(state)
    state = C.persist_state(P.purge_failed_urls(state, reports), "purged")
    moves = R.movable(state, moves.join(state.urls.select(F.col("id").alias("old_id")), "old_id", "left_semi"))
    state = C.persist_state(R.remap_url_ids(state, moves), "remapped")
    state = C.persist_state(ingest_records(state, records), "ingested")
    return state.urls.join(state.ranks.withColumnRenamed("url_id", "id"), "id", "left").select("id", "url", "rank")


# ---------------------------------------------------------------- alias chains

def redirect_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Redirects whose target redirects again, which one-hop resolution stops short of."""
    return G.redirect_chains(C.snapshot(spark, folder))


def canonical_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical pointers whose target declares another canonical."""
    return G.canonical_chains(C.snapshot(spark, folder).urls)


def alias_chain_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Where the redirects and canonical pointers of every URL end, and which ones run in circles."""
    return A.alias_chain_ends(C.snapshot(spark, folder))
