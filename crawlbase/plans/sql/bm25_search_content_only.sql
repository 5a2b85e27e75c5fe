-- Ten best pages per query by BM25 over content.
WITH f AS (SELECT url_id, 'title' AS field, title AS txt FROM crawl_pages
      UNION ALL SELECT url_id, 'description', description FROM crawl_pages
      UNION ALL SELECT url_id, 'content', content FROM crawl_pages),
t AS (SELECT url_id, field, list_transform(regexp_extract_all(coalesce(txt, ''), '[\p{L}\p{N}]+'), lambda x: lower(x)) AS toks FROM f),
ft AS (SELECT url_id, field, toks, len(toks) AS field_len FROM t WHERE len(toks) > 0),
post AS (SELECT url_id, field, term, count(*)::BIGINT AS tf, any_value(field_len)::BIGINT AS field_len
         FROM (SELECT url_id, field, field_len, unnest(toks) AS term FROM ft)
         GROUP BY url_id, field, term),
stats AS (SELECT field, count(*)::DOUBLE AS docs, avg(field_len) AS avg_len FROM ft GROUP BY field),
df AS (SELECT field, term, count(*)::DOUBLE AS df FROM post GROUP BY field, term),
q AS (SELECT DISTINCT query_id, unnest(list_distinct(list_transform(regexp_extract_all(coalesce(query, ''), '[\p{L}\p{N}]+'), lambda x: lower(x)))) AS term FROM search_queries),
s AS (SELECT q.query_id, p.url_id,
             sum(ln(1 + (st.docs - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
                 / (p.tf + 1.2 * (0.25 + 0.75 * p.field_len / st.avg_len))) AS score
      FROM q JOIN post p ON p.term = q.term JOIN df d ON d.field = p.field AND d.term = p.term
      JOIN stats st ON st.field = p.field
      WHERE p.field IN ('content')
      GROUP BY q.query_id, p.url_id),
r AS (SELECT query_id, url_id, score,
             row_number() OVER (PARTITION BY query_id ORDER BY CAST(format('{:.11e}', score) AS DOUBLE) DESC, url_id) AS position
      FROM s)
SELECT query_id, position::INTEGER AS position, url_id, score FROM r WHERE position <= 10
