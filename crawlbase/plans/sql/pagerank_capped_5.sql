-- PageRank as published, with at most five steps.
WITH RECURSIVE
resolved AS (
    SELECT DISTINCT
        coalesce(us.canonical_url_id, l.source_url_id) AS src,
        coalesce(ur.canonical_url_id, r.destination_url_id, ud.canonical_url_id,
                 l.destination_url_id) AS dst
    FROM crawl_links l
    LEFT JOIN crawl_urls us ON us.id = l.source_url_id
    LEFT JOIN crawl_redirects r ON r.source_url_id = l.destination_url_id
    LEFT JOIN crawl_urls ur ON ur.id = r.destination_url_id
    LEFT JOIN crawl_urls ud ON ud.id = l.destination_url_id),
deg AS (SELECT src, count(*)::DOUBLE AS c FROM resolved GROUP BY src),
e AS (SELECT r.src, r.dst, 1.0::DOUBLE / d.c AS w FROM resolved r JOIN deg d USING (src)),
n AS (SELECT count(*)::DOUBLE AS n FROM crawl_urls),
pr(i, url_id, rank) AS (
    SELECT 0, id, 1.0::DOUBLE / (SELECT n FROM n) FROM crawl_urls
    UNION ALL
    SELECT p.i + 1, e.dst,
           (1.0::DOUBLE - 0.85::DOUBLE) / (SELECT n FROM n) + 0.85::DOUBLE * sum(p.rank * e.w)
    FROM pr p JOIN e ON e.src = p.url_id
    WHERE p.i < 5
    GROUP BY p.i, e.dst),
delta AS (SELECT a.i, sum(abs(a.rank - b.rank)) AS d
          FROM pr a JOIN pr b ON b.i = a.i - 1 AND b.url_id = a.url_id GROUP BY a.i),
stop AS (SELECT min(s.i) AS i FROM range(1, 5 + 1) s(i) LEFT JOIN delta d ON d.i = s.i
         WHERE d.d IS NULL OR d.d < 0.0001 OR s.i = 5)
SELECT url_id, rank FROM pr
WHERE i = CASE WHEN 5 <= 0 THEN 0 ELSE (SELECT i FROM stop) END
