-- The five most frequent raw roof materials.
SELECT row_number() OVER (ORDER BY n DESC, material)::BIGINT AS rank, material, n FROM (
  SELECT roof_material_majority AS material, count(*) AS n FROM structures
  WHERE roof_material_majority IS NOT NULL GROUP BY 1 ORDER BY n DESC, material LIMIT 5)
