-- Twenty equal-width pack-size bins over non-salsa lines.
WITH v AS (SELECT CAST(TRY_CAST(nullif(regexp_extract(prod_name, '[0-9]+', 0), '') AS INTEGER) AS DOUBLE) AS x FROM basket_lines WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false)),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 20 AS bin_start, lo + i * (hi - lo) / 20 AS bin_end, lo, hi
         FROM b, range(1, 21) AS t(i) WHERE lo IS NOT NULL)
SELECT bin, bin_start, bin_end,
       CAST((SELECT count(*) FROM v WHERE (x >= bin_start AND x < bin_end) OR (bin = 20 AND x = hi)
             OR (lo = hi AND bin = 1 AND x = lo)) AS BIGINT) AS lines
FROM bins
