WITH records AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS record,
        CASE WHEN record IS NULL THEN 'malformed' ELSE 'ok' END AS status
    FROM game_lines
    WHERE trim(line, ' ') <> ''
)
SELECT * FROM {{typed_game_records}}
