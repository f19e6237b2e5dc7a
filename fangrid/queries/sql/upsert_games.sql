WITH latest AS {{latest_games}}
SELECT cleaned.*, fetched_at, merge_action
FROM (WITH games_raw AS (FROM latest) FROM {{clean_games}}) cleaned JOIN latest USING (appid)
