-- Redirects leaving ('from') or reaching ('to') a reported URL.
WITH k AS (SELECT DISTINCT u.url AS key_url, u.id FROM crawl_urls u
           JOIN failure_reports f ON f.url = u.url),
e AS (SELECT source_url_id AS key_id, 'from' AS direction, destination_url_id AS other_url_id,
             redirect_type, created_at FROM crawl_redirects
      UNION ALL
      SELECT destination_url_id, 'to', source_url_id, redirect_type, created_at FROM crawl_redirects)
SELECT k.key_url, e.direction, e.other_url_id, o.url AS other_url, e.redirect_type, e.created_at
FROM k JOIN e ON e.key_id = k.id
LEFT JOIN crawl_urls o ON o.id = e.other_url_id
