WITH texts AS (SELECT price AS text FROM game_snapshots)
SELECT DISTINCT appid, fetched_at, ccu, number AS cents FROM game_snapshots LEFT JOIN {{numeric_texts}} ON text = price
