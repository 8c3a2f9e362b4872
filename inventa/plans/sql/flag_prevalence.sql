-- Per state and flag: parcels with the flag true, percent, and the flag's ranked national mean.
WITH l AS (
  UNPIVOT (SELECT region,
                  count(*) AS _n,
                  count(*) FILTER (WHERE has_pool) AS has_pool,
                  count(*) FILTER (WHERE has_trampoline) AS has_trampoline,
                  count(*) FILTER (WHERE has_wooden_deck) AS has_wooden_deck,
                  count(*) FILTER (WHERE has_enclosure) AS has_enclosure,
                  count(*) FILTER (WHERE has_tennis_court) AS has_tennis_court,
                  count(*) FILTER (WHERE has_basketball_court) AS has_basketball_court,
                  count(*) FILTER (WHERE has_sport_pitch) AS has_sport_pitch,
                  count(*) FILTER (WHERE has_shed) AS has_shed,
                  count(*) FILTER (WHERE has_garage) AS has_garage,
                  count(*) FILTER (WHERE has_adu) AS has_adu,
                  count(*) FILTER (WHERE has_solar_panels_ground) AS has_solar_panels_ground,
                  count(*) FILTER (WHERE has_driveway) AS has_driveway,
                  count(*) FILTER (WHERE has_vehicle) AS has_vehicle
           FROM parcels GROUP BY region)
  ON COLUMNS(* EXCLUDE (region, _n)) INTO NAME flag VALUE n_true),
p AS (SELECT region, flag, n_true::BIGINT AS n_true, 100.0 * n_true / _n AS pct FROM l),
m AS (SELECT flag, avg(pct) AS national_mean FROM p GROUP BY flag),
r AS (SELECT flag, national_mean, row_number() OVER (ORDER BY national_mean DESC, flag) AS rank FROM m)
SELECT p.region, p.flag, p.n_true, p.pct, r.national_mean, r.rank::BIGINT AS rank
FROM p JOIN r USING (flag)
