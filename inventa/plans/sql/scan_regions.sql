-- Rows per state and layer over all eight states (zero when absent).
WITH r AS (SELECT unnest(['NSW', 'VIC', 'QLD', 'WA', 'SA', 'ACT', 'TAS', 'NT']) AS region),
t AS (SELECT unnest(['structures', 'parcels', 'roof_features', 'ground_features']) AS layer_table),
c AS (SELECT region, 'structures' AS layer_table, count(*) AS n FROM structures GROUP BY region
      UNION ALL SELECT region, 'parcels', count(*) FROM parcels GROUP BY region
      UNION ALL SELECT region, 'roof_features', count(*) FROM roof_features GROUP BY region
      UNION ALL SELECT region, 'ground_features', count(*) FROM ground_features GROUP BY region)
SELECT r.region, t.layer_table, coalesce(c.n, 0)::BIGINT AS n
FROM r CROSS JOIN t LEFT JOIN c ON c.region = r.region AND c.layer_table = t.layer_table
