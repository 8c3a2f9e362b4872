-- Parcels reduced to the joined attributes (all present in the stored table).
SELECT parcel_id, region, has_pool, has_trampoline, has_wooden_deck, has_enclosure,
       pools_total_area::DOUBLE AS pools_total_area
FROM parcels
