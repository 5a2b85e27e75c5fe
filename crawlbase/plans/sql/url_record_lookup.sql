-- Stored rows of URLs named by a failure report.
SELECT u.id, u.url, u.failed_tries, u.last_crawled_at, u.queued, u.created_at, u.canonical_url_id
FROM crawl_urls u WHERE u.url IN (SELECT url FROM failure_reports)
