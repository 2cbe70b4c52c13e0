-- Twenty most frequent letter-only words of product names split on single spaces.
WITH words AS (SELECT unnest(string_split(prod_name, ' ')) AS word FROM basket_lines WHERE prod_name IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM (SELECT word, CAST(count(*) AS BIGINT) AS occurrences FROM words WHERE regexp_full_match(word, '[A-Za-z]+') GROUP BY word)
ORDER BY rank LIMIT 20
