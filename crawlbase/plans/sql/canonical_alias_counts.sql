-- Per canonical target: pointing URLs, whether it points at itself, whether it exists.
SELECT c.canonical_url_id, c.aliases,
       coalesce(t.canonical_url_id = t.id, false) AS self_canonical,
       t.id IS NOT NULL AS known
FROM (SELECT canonical_url_id, count(*)::BIGINT AS aliases FROM crawl_urls
      WHERE canonical_url_id IS NOT NULL GROUP BY 1) c
LEFT JOIN crawl_urls t ON t.id = c.canonical_url_id
