-- National totals per ground layer from the per-state densities, plus an ALL row.
WITH f AS (SELECT region, layer, count(*) AS n_features FROM ground_features GROUP BY region, layer),
p AS (SELECT region, count(*) AS n_parcels FROM parcels GROUP BY region),
d AS (SELECT f.region, f.layer, f.n_features, p.n_parcels, 100.0 * f.n_features / p.n_parcels AS per_100
      FROM f JOIN p USING (region))
SELECT layer, sum(n_features)::BIGINT AS n_features, avg(per_100) AS mean_per_100,
       100.0 * sum(n_features) / sum(n_parcels) AS weighted_per_100,
       arg_min(region, (-per_100, region)) AS top_region, NULL::BIGINT AS total_with_parcels
FROM d GROUP BY layer
UNION ALL
SELECT 'ALL', sum(n_features)::BIGINT, NULL, NULL, NULL,
       (sum(n_features) + (SELECT count(*) FROM parcels))::BIGINT
FROM d
