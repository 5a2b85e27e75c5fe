-- Offending rows per key, reference, NOT NULL and length constraint.
WITH ids AS (SELECT DISTINCT id FROM crawl_urls WHERE id IS NOT NULL)
SELECT 'crawl_urls.id:pk' AS constraint_name,
       ((SELECT count(*) FROM crawl_urls WHERE id IS NULL)
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM crawl_urls
           WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)))::BIGINT AS violations
UNION ALL SELECT 'crawl_urls.url:unique',
       ((SELECT count(*) FROM crawl_urls WHERE url IS NULL)
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM crawl_urls
           WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'crawl_links.source_url_id,destination_url_id:pk',
       ((SELECT count(*) FROM crawl_links WHERE source_url_id IS NULL OR destination_url_id IS NULL)
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM crawl_links
           WHERE source_url_id IS NOT NULL AND destination_url_id IS NOT NULL
           GROUP BY source_url_id, destination_url_id HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'crawl_redirects.source_url_id:pk',
       ((SELECT count(*) FROM crawl_redirects WHERE source_url_id IS NULL)
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM crawl_redirects
           WHERE source_url_id IS NOT NULL GROUP BY source_url_id HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'crawl_pages.url_id:pk',
       ((SELECT count(*) FROM crawl_pages WHERE url_id IS NULL)
        + (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM crawl_pages
           WHERE url_id IS NOT NULL GROUP BY url_id HAVING count(*) > 1)))::BIGINT
UNION ALL SELECT 'crawl_links.source_url_id:fk', count(*)::BIGINT FROM crawl_links
       WHERE source_url_id IS NOT NULL AND source_url_id NOT IN (SELECT id FROM ids)
UNION ALL SELECT 'crawl_links.destination_url_id:fk', count(*)::BIGINT FROM crawl_links
       WHERE destination_url_id IS NOT NULL AND destination_url_id NOT IN (SELECT id FROM ids)
UNION ALL SELECT 'crawl_redirects.source_url_id:fk', count(*)::BIGINT FROM crawl_redirects
       WHERE source_url_id IS NOT NULL AND source_url_id NOT IN (SELECT id FROM ids)
UNION ALL SELECT 'crawl_redirects.destination_url_id:fk', count(*)::BIGINT FROM crawl_redirects
       WHERE destination_url_id IS NOT NULL AND destination_url_id NOT IN (SELECT id FROM ids)
UNION ALL SELECT 'crawl_pages.url_id:fk', count(*)::BIGINT FROM crawl_pages
       WHERE url_id IS NOT NULL AND url_id NOT IN (SELECT id FROM ids)
UNION ALL SELECT 'crawl_urls.canonical_url_id:fk', count(*)::BIGINT FROM crawl_urls
       WHERE canonical_url_id IS NOT NULL AND canonical_url_id NOT IN (SELECT id FROM ids)
UNION ALL SELECT 'crawl_urls.failed_tries:not_null', count(*)::BIGINT FROM crawl_urls WHERE failed_tries IS NULL
UNION ALL SELECT 'crawl_urls.queued:not_null', count(*)::BIGINT FROM crawl_urls WHERE queued IS NULL
UNION ALL SELECT 'crawl_urls.created_at:not_null', count(*)::BIGINT FROM crawl_urls WHERE created_at IS NULL
UNION ALL SELECT 'crawl_redirects.redirect_type:not_null', count(*)::BIGINT FROM crawl_redirects WHERE redirect_type IS NULL
UNION ALL SELECT 'crawl_redirects.created_at:not_null', count(*)::BIGINT FROM crawl_redirects WHERE created_at IS NULL
UNION ALL SELECT 'crawl_pages.content:not_null', count(*)::BIGINT FROM crawl_pages WHERE content IS NULL
UNION ALL SELECT 'crawl_pages.created_at:not_null', count(*)::BIGINT FROM crawl_pages WHERE created_at IS NULL
UNION ALL SELECT 'crawl_urls.url:max_len', count(*)::BIGINT FROM crawl_urls WHERE length(url) > 2048
UNION ALL SELECT 'crawl_pages.icon:max_len', count(*)::BIGINT FROM crawl_pages WHERE length(icon) > 2048
