-- Unknown link targets of applied winners: first sighting and linking pages.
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
b AS (SELECT batch_id, bool_and(reason IS NULL) AS applied FROM v GROUP BY batch_id),
w AS (SELECT DISTINCT ON (v.batch_id, v.url) v.* FROM v JOIN b USING (batch_id)
      WHERE b.applied ORDER BY v.batch_id, v.url, v.batch_pos),
t AS (SELECT url, submitted_at, unnest(list_distinct(links)) AS target FROM w)
SELECT target AS url, min(submitted_at) AS first_seen_at, count(DISTINCT url)::BIGINT AS linking_pages
FROM t WHERE target IS NOT NULL AND target NOT IN (SELECT url FROM crawl_urls WHERE url IS NOT NULL)
GROUP BY target
