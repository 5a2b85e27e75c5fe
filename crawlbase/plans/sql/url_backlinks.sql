-- Stored links ending at a reported URL.
WITH k AS (SELECT DISTINCT u.url AS key_url, u.id FROM crawl_urls u
           JOIN failure_reports f ON f.url = u.url)
SELECT k.key_url, l.source_url_id, s.url AS source_url
FROM k JOIN crawl_links l ON l.destination_url_id = k.id
LEFT JOIN crawl_urls s ON s.id = l.source_url_id
