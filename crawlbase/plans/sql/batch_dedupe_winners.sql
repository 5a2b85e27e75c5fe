-- Lowest batch position per batch and url (NULL url is one group).
SELECT batch_id, url, min(batch_pos) AS batch_pos FROM crawl_records GROUP BY batch_id, url
