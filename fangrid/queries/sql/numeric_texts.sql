-- The number of each numeric value in the relation `texts(text)`, which the including statement defines.
SELECT text, number
FROM (
    SELECT text, TRY_CAST(regexp_replace(text, '[\s\x0B]', '', 'g') AS DOUBLE) + 0.0 AS number
    FROM texts
    WHERE regexp_full_match(text, '[\s\x0B]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x0B]*')
    GROUP BY text
)
WHERE isfinite(number)
