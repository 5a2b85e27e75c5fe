-- URLs at or over five failures.
SELECT id, url, failed_tries, last_crawled_at FROM crawl_urls WHERE failed_tries >= 5
