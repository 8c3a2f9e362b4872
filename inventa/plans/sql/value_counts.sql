-- Frequencies of three building attributes over all rows, nulls dropped.
SELECT 'roof_material_majority' AS attribute, roof_material_majority AS value, count(*) AS n
FROM structures WHERE roof_material_majority IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'roof_shape_majority', roof_shape_majority, count(*)
FROM structures WHERE roof_shape_majority IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'is_primary', CASE WHEN is_primary THEN 'true' ELSE 'false' END, count(*)
FROM structures WHERE is_primary IS NOT NULL GROUP BY 2
