-- Rows per table, canonical pointers, never-crawled URLs and resolved edges.
WITH resolved AS (
    SELECT DISTINCT
        coalesce(us.canonical_url_id, l.source_url_id) AS s,
        coalesce(ur.canonical_url_id, r.destination_url_id, ud.canonical_url_id,
                 l.destination_url_id) AS d
    FROM crawl_links l
    LEFT JOIN crawl_urls us ON us.id = l.source_url_id
    LEFT JOIN crawl_redirects r ON r.source_url_id = l.destination_url_id
    LEFT JOIN crawl_urls ur ON ur.id = r.destination_url_id
    LEFT JOIN crawl_urls ud ON ud.id = l.destination_url_id
)
SELECT (SELECT count(*) FROM crawl_urls)::BIGINT AS urls,
       (SELECT count(*) FROM crawl_links)::BIGINT AS links,
       (SELECT count(*) FROM crawl_redirects)::BIGINT AS redirects,
       (SELECT count(*) FROM crawl_pages)::BIGINT AS pages,
       (SELECT count(canonical_url_id) FROM crawl_urls)::BIGINT AS with_canonical,
       (SELECT count(*) FROM crawl_urls WHERE last_crawled_at IS NULL)::BIGINT AS never_crawled,
       (SELECT count(*) FROM resolved)::BIGINT AS resolved_edges
