-- Tree overlap rounded half to even; null and NaN give zero.
SELECT structure_id, parcel_id, region,
       CASE WHEN roof_tree_overlap_pct IS NULL OR isnan(roof_tree_overlap_pct) THEN 0.0
            ELSE round_even(roof_tree_overlap_pct, 0) END AS roof_tree
FROM structures
