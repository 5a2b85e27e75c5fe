-- Never-crawled URLs with the number of stored links pointing at each.
SELECT u.id, u.url, u.queued, u.failed_tries, coalesce(c.n, 0)::BIGINT AS inbound_links
FROM crawl_urls u
LEFT JOIN (SELECT destination_url_id, count(*) AS n FROM crawl_links GROUP BY 1) c
       ON c.destination_url_id = u.id
WHERE u.last_crawled_at IS NULL
