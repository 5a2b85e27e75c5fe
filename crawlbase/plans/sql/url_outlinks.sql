-- Stored links leaving a reported URL.
WITH k AS (SELECT DISTINCT u.url AS key_url, u.id FROM crawl_urls u
           JOIN failure_reports f ON f.url = u.url)
SELECT k.key_url, l.destination_url_id, d.url AS destination_url
FROM k JOIN crawl_links l ON l.source_url_id = k.id
LEFT JOIN crawl_urls d ON d.id = l.destination_url_id
