-- The id each URL counts as at either end of a link.
SELECT u.id AS url_id,
       coalesce(u.canonical_url_id, u.id) AS as_source_id,
       coalesce(ur.canonical_url_id, r.destination_url_id, u.canonical_url_id, u.id)
           AS as_destination_id
FROM crawl_urls u
LEFT JOIN crawl_redirects r ON r.source_url_id = u.id
LEFT JOIN crawl_urls ur ON ur.id = r.destination_url_id
