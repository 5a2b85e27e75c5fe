-- Redirects whose target is itself the source of a redirect.
SELECT a.source_url_id, a.destination_url_id AS hop_url_id, b.destination_url_id AS final_url_id
FROM crawl_redirects a JOIN crawl_redirects b ON b.source_url_id = a.destination_url_id
