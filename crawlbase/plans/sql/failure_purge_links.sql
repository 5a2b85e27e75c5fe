-- Links with neither end purged.
WITH last AS (
    SELECT url, failed_tries FROM (
        SELECT url, failed_tries, row_number() OVER (
            PARTITION BY url ORDER BY reported_at DESC, failed_tries DESC) AS rn
        FROM failure_reports) WHERE rn = 1),
peak AS (SELECT url, max(failed_tries) AS peak FROM failure_reports GROUP BY url),
dead AS (SELECT u.id FROM crawl_urls u JOIN peak p ON p.url = u.url WHERE p.peak >= 5)
SELECT source_url_id, destination_url_id FROM crawl_links
WHERE source_url_id NOT IN (SELECT id FROM dead) AND destination_url_id NOT IN (SELECT id FROM dead)
