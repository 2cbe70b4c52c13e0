-- Numeric summary of loyalty card numbers with interpolated quartiles.
SELECT 'card' AS column_name, CAST(count(card) AS BIGINT) AS count, avg(CAST(card AS DOUBLE)) AS mean,
       stddev_samp(CAST(card AS DOUBLE)) AS std, CAST(min(card) AS DOUBLE) AS min,
       quantile_cont(CAST(card AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(card AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(card AS DOUBLE), 0.75) AS p75, CAST(max(card) AS DOUBLE) AS max
FROM loyalty_segments
