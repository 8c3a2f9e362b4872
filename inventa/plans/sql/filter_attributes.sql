-- Parcel rows passing each documented attribute screen.
SELECT 'pool_and_solar' AS screen, parcel_id, region FROM parcels WHERE has_pool AND has_solar_panels_ground
UNION ALL SELECT 'steep', parcel_id, region FROM parcels WHERE parcel_steep_slope
UNION ALL SELECT 'impervious', parcel_id, region FROM parcels WHERE impervious_surface_pct > 80
UNION ALL SELECT 'large', parcel_id, region FROM parcels WHERE parcel_area > 5000
UNION ALL SELECT 'matched', parcel_id, region FROM parcels WHERE imagery_match_method IN ('30day', '60day')
