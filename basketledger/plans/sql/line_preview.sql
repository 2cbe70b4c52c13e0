-- The five lines with the smallest line sequence.
SELECT * FROM basket_lines ORDER BY line_seq LIMIT 5
