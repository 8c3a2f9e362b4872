-- Parcel flags as TRUE/FALSE labels; sport court is tennis, basketball or pitch.
SELECT parcel_id, region,
       CASE WHEN has_trampoline THEN 'TRUE' ELSE 'FALSE' END AS trampoline,
       CASE WHEN has_wooden_deck THEN 'TRUE' ELSE 'FALSE' END AS deck,
       CASE WHEN has_pool THEN 'TRUE' ELSE 'FALSE' END AS pool,
       CASE WHEN has_enclosure THEN 'TRUE' ELSE 'FALSE' END AS enclosure,
       CASE WHEN coalesce(has_tennis_court, false) OR coalesce(has_basketball_court, false)
                 OR coalesce(has_sport_pitch, false) THEN 'TRUE' ELSE 'FALSE' END AS sport_court,
       pools_total_area::DOUBLE AS pool_area
FROM parcels
