-- URLs whose canonical pointer names a reported URL.
WITH k AS (SELECT DISTINCT u.url AS key_url, u.id FROM crawl_urls u
           JOIN failure_reports f ON f.url = u.url)
SELECT k.key_url, a.id AS alias_id, a.url AS alias_url
FROM k JOIN crawl_urls a ON a.canonical_url_id = k.id
