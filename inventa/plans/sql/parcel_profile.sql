-- Per-state parcel statistics; NaN counts as missing.
WITH p AS (
  SELECT region, parcel_steep_slope, imagery_collection_name,
         CASE WHEN isnan(parcel_area) THEN NULL ELSE parcel_area END AS a,
         CASE WHEN isnan(impervious_surface_pct) THEN NULL ELSE impervious_surface_pct END AS imp,
         CASE WHEN isnan(ground_slope) THEN NULL ELSE ground_slope END AS sl
  FROM parcels)
SELECT region, count(*) AS n, avg(a) AS area_mean, median(a) AS area_median, min(a) AS area_min,
       max(a) AS area_max, stddev_samp(a) AS area_std, avg(imp) AS impervious_mean,
       median(imp) AS impervious_median, avg(sl) AS slope_mean, median(sl) AS slope_median,
       count(*) FILTER (WHERE parcel_steep_slope) AS n_steep,
       count(DISTINCT imagery_collection_name) AS n_collections
FROM p GROUP BY region
