-- The status and values of each row in the relation `lines`, which the including statement defines.
SELECT line_id, file_name, CASE WHEN is_ok THEN 'ok' ELSE 'malformed' END AS status,
    CASE WHEN is_ok THEN [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS v
FROM (SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){6}') AS is_ok FROM lines WHERE line <> '')
