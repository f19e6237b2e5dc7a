WITH records AS (
    SELECT page, entry_no, json_merge_patch(value, json_object('appid', appid)) AS record FROM {{catalog_records}}
),
games_raw AS (
    SELECT * FROM {{typed_game_records}} QUALIFY row_number() OVER (PARTITION BY appid ORDER BY page, entry_no) = 1
),
placed AS {{joined_analysis}}
SELECT * FROM {{grid_report}}
