-- Stored links rewritten one hop: source through its canonical; destination
-- through its redirect target's canonical, the target, its own canonical.
SELECT DISTINCT
    coalesce(us.canonical_url_id, l.source_url_id) AS source_url_id,
    coalesce(ur.canonical_url_id, r.destination_url_id, ud.canonical_url_id,
             l.destination_url_id) AS destination_url_id
FROM crawl_links l
LEFT JOIN crawl_urls us ON us.id = l.source_url_id
LEFT JOIN crawl_redirects r ON r.source_url_id = l.destination_url_id
LEFT JOIN crawl_urls ur ON ur.id = r.destination_url_id
LEFT JOIN crawl_urls ud ON ud.id = l.destination_url_id
