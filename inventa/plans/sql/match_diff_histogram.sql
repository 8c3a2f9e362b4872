-- 50 equal-width bins of the signed day differences over their own range.
WITH v AS (SELECT imagery_date_diff_days::DOUBLE AS d FROM parcels WHERE imagery_date_diff_days IS NOT NULL),
s AS (SELECT min(d) AS lo, max(d) AS hi FROM v),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1
                  ELSE least(floor((v.d - s.lo) / ((s.hi - s.lo) / 50.0))::BIGINT + 1, 50) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin::BIGINT AS bin, s.lo + (g.bin - 1) * (s.hi - s.lo) / 50.0 AS lower,
       s.lo + g.bin * (s.hi - s.lo) / 50.0 AS upper, coalesce(c.n, 0)::BIGINT AS n
FROM s, range(1, 51) AS g(bin) LEFT JOIN c ON c.bin = g.bin
WHERE s.lo IS NOT NULL
