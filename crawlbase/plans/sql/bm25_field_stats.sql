-- Pages with a token per field and their mean token count.
WITH f AS (SELECT url_id, 'title' AS field, title AS txt FROM crawl_pages
      UNION ALL SELECT url_id, 'description', description FROM crawl_pages
      UNION ALL SELECT url_id, 'content', content FROM crawl_pages),
t AS (SELECT url_id, field, list_transform(regexp_extract_all(coalesce(txt, ''), '[\p{L}\p{N}]+'), lambda x: lower(x)) AS toks FROM f),
ft AS (SELECT url_id, field, toks, len(toks) AS field_len FROM t WHERE len(toks) > 0),
post AS (SELECT url_id, field, term, count(*)::BIGINT AS tf, any_value(field_len)::BIGINT AS field_len
         FROM (SELECT url_id, field, field_len, unnest(toks) AS term FROM ft)
         GROUP BY url_id, field, term)
SELECT field, count(*)::BIGINT AS docs, avg(field_len)::DOUBLE AS avg_len FROM ft GROUP BY field
