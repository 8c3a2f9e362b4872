-- Roof feature rows and total stated area per layer.
SELECT layer, count(*) AS n, sum(area_sqm) AS total_area FROM roof_features GROUP BY layer
