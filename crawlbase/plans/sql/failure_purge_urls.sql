-- Surviving URLs with their last reported counter; pointers to purged URLs cleared.
WITH last AS (
    SELECT url, failed_tries FROM (
        SELECT url, failed_tries, row_number() OVER (
            PARTITION BY url ORDER BY reported_at DESC, failed_tries DESC) AS rn
        FROM failure_reports) WHERE rn = 1),
peak AS (SELECT url, max(failed_tries) AS peak FROM failure_reports GROUP BY url),
dead AS (SELECT u.id FROM crawl_urls u JOIN peak p ON p.url = u.url WHERE p.peak >= 5)
SELECT u.id, u.url, coalesce(l.failed_tries, u.failed_tries) AS failed_tries, u.last_crawled_at,
       u.queued, u.created_at,
       CASE WHEN u.canonical_url_id IN (SELECT id FROM dead) THEN NULL ELSE u.canonical_url_id END
           AS canonical_url_id
FROM crawl_urls u LEFT JOIN last l ON l.url = u.url
WHERE u.id NOT IN (SELECT id FROM dead)
