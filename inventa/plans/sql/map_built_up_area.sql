WITH places AS (
  SELECT structure_id, floor((xmin + xmax) / 2 / 1000) AS x, floor((ymin + ymax) / 2 / 1000) AS y
  FROM structures
  QUALIFY row_number() OVER (PARTITION BY structure_id ORDER BY region, parcel_id NULLS LAST) = 1
), sizes AS (
  SELECT structure_id, max(area_sqm) FILTER (NOT isnan(area_sqm)) AS area, coalesce(bool_or(is_primary), false) AS is_main
  FROM structures GROUP BY structure_id
)
SELECT x::BIGINT AS cell_x, y::BIGINT AS cell_y, count(*) AS n_buildings, count(*) FILTER (is_main) AS n_primary,
       coalesce(sum(area), 0) AS built_sqm, median(area) AS median_sqm
FROM places JOIN sizes USING (structure_id)
GROUP BY x, y
