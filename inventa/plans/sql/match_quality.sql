-- Per-state imagery match rate and day-difference statistics of matched rows.
SELECT region, count(*) AS n,
       count(*) FILTER (WHERE imagery_match_method = '30day') AS n_30day,
       count(*) FILTER (WHERE imagery_match_method = '60day') AS n_60day,
       count(*) - count(*) FILTER (WHERE imagery_match_method IN ('30day', '60day')) AS n_unmatched,
       100.0 * count(*) FILTER (WHERE imagery_match_method IN ('30day', '60day')) / count(*) AS match_rate,
       avg(imagery_date_diff_days::DOUBLE) FILTER (WHERE imagery_match_method IN ('30day', '60day')) AS diff_mean,
       median(imagery_date_diff_days::DOUBLE) FILTER (WHERE imagery_match_method IN ('30day', '60day')) AS diff_median,
       stddev_samp(imagery_date_diff_days::DOUBLE) FILTER (WHERE imagery_match_method IN ('30day', '60day')) AS diff_std
FROM parcels GROUP BY region
