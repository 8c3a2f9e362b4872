-- Case-sensitive roof recoding to delivery labels and condition score.
SELECT structure_id, parcel_id, region,
       CASE WHEN roof_shape_majority IN ('gable', 'hip', 'flat') THEN roof_shape_majority ELSE 'Unknown' END AS roof_shape,
       CASE roof_material_majority WHEN 'metal' THEN 'metal' WHEN 'concrete_tile' THEN 'tile'
            WHEN 'clay_tile' THEN 'tile' WHEN 'tile' THEN 'tile' WHEN 'solid_concrete' THEN 'membrane'
            ELSE 'Unknown' END AS roof_material,
       CASE roof_condition_general WHEN 'excellent' THEN 5.0 WHEN 'good' THEN 4.0 WHEN 'fair' THEN 3.0
            WHEN 'poor' THEN 2.0 ELSE 3.0 END::DOUBLE AS roof_condition
FROM structures
