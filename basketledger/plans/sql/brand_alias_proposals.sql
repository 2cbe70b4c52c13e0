-- Brand words that are another brand word with characters left out.
WITH RECURSIVE words AS (
    SELECT lower(regexp_extract(prod_name, '\S+', 0)) AS word, count(*) AS lines
    FROM basket_lines
    WHERE NOT coalesce(lower(prod_name) LIKE '%salsa%', false) AND regexp_extract(prod_name, '\S+', 0) <> ''
    GROUP BY 1
),
-- How far the letters of the short word are found, one after the other, in the long one.
matched AS (
    SELECT a.word AS alias, b.word AS brand, a.lines AS alias_lines, b.lines AS brand_lines, 1 AS found, substr(b.word, 2) AS rest
    FROM words a JOIN words b ON a.word[1] = b.word[1] AND length(a.word) < length(b.word)
    UNION ALL
    SELECT alias, brand, alias_lines, brand_lines, found + 1, substr(rest, strpos(rest, alias[found + 1]) + 1)
    FROM matched WHERE found < length(alias) AND strpos(rest, alias[found + 1]) > 0
)
SELECT alias, brand, alias_lines, brand_lines FROM matched WHERE found = length(alias)
