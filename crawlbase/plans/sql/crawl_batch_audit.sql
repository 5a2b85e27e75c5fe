-- Per batch: arrival, distinct records and URLs, whether it applies, its turn.
WITH r AS (SELECT DISTINCT ON (batch_id, batch_pos) * FROM crawl_records),
v AS (
  SELECT *, CASE
    WHEN url IS NULL THEN 'missing_url'
    WHEN content IS NULL THEN 'missing_content'
    WHEN length(url) > 2048 THEN 'url_too_long'
    WHEN length(old_url) > 2048 THEN 'old_url_too_long'
    WHEN length(canonical_url) > 2048 THEN 'canonical_url_too_long'
    WHEN length(icon) > 2048 THEN 'icon_too_long'
    WHEN len(list_filter(coalesce(links, []), lambda x: x IS NULL)) > 0 THEN 'null_link'
    WHEN len(list_filter(coalesce(links, []), lambda x: length(x) > 2048)) > 0 THEN 'link_too_long'
    WHEN redirect_type IS NOT NULL AND NOT coalesce(
         regexp_matches(redirect_type, '^\s*[+-]?[0-9]+\s*$')
         AND TRY_CAST(regexp_extract(redirect_type, '^\s*([+-]?[0-9]+)\s*$', 1) AS HUGEINT)
             BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_redirect_type'
  END AS reason
  FROM r),
b AS (SELECT batch_id, bool_and(reason IS NULL) AS applied FROM v GROUP BY batch_id)
SELECT v.batch_id, min(v.submitted_at) AS submitted_at, count(*)::BIGINT AS records,
       count(DISTINCT v.url)::BIGINT AS distinct_urls, bool_and(v.reason IS NULL) AS applied,
       (row_number() OVER (ORDER BY min(v.submitted_at), v.batch_id))::INTEGER AS apply_order
FROM v GROUP BY v.batch_id
