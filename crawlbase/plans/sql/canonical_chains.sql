-- URLs whose canonical target points at a different canonical.
SELECT a.id AS url_id, a.canonical_url_id, b.canonical_url_id AS next_url_id
FROM crawl_urls a JOIN crawl_urls b ON b.id = a.canonical_url_id
WHERE b.canonical_url_id IS NOT NULL AND b.canonical_url_id <> a.canonical_url_id
