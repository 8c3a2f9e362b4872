-- Every parcel row of every state file, copies kept.
SELECT parcel_id, region FROM parcels
