-- Rows whose non-NULL reference names no URL id.
WITH ids AS (SELECT DISTINCT id FROM crawl_urls WHERE id IS NOT NULL)
SELECT 'crawl_links' AS table_name, 'source_url_id' AS column_name, source_url_id AS row_id,
       destination_url_id AS other_id, source_url_id AS missing_id
FROM crawl_links WHERE source_url_id IS NOT NULL AND source_url_id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT 'crawl_links', 'destination_url_id', source_url_id, destination_url_id, destination_url_id
FROM crawl_links WHERE destination_url_id IS NOT NULL AND destination_url_id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT 'crawl_redirects', 'source_url_id', source_url_id, NULL, source_url_id
FROM crawl_redirects WHERE source_url_id IS NOT NULL AND source_url_id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT 'crawl_redirects', 'destination_url_id', source_url_id, NULL, destination_url_id
FROM crawl_redirects WHERE destination_url_id IS NOT NULL AND destination_url_id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT 'crawl_pages', 'url_id', url_id, NULL, url_id
FROM crawl_pages WHERE url_id IS NOT NULL AND url_id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT 'crawl_urls', 'canonical_url_id', id, NULL, canonical_url_id
FROM crawl_urls WHERE canonical_url_id IS NOT NULL AND canonical_url_id NOT IN (SELECT id FROM ids)
