-- Rows before and distinct features after consolidation, per state and layer.
SELECT region, layer, count(*) AS n_before, count(DISTINCT feature_id) AS n_after,
       count(*) - count(DISTINCT feature_id) AS n_lost, count(*) = count(DISTINCT feature_id) AS ok
FROM ground_features GROUP BY region, layer
