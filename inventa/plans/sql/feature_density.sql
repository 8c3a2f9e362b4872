-- Ground features per state and layer against the state's parcel rows.
WITH f AS (SELECT region, layer, count(*) AS n_features FROM ground_features GROUP BY region, layer),
p AS (SELECT region, count(*) AS n_parcels FROM parcels GROUP BY region)
SELECT f.region, f.layer, f.n_features, p.n_parcels, f.n_features / p.n_parcels AS per_parcel,
       100.0 * f.n_features / p.n_parcels AS per_100
FROM f JOIN p USING (region)
