WITH latest AS (FROM {{latest_games}} WHERE fetched_at IS NOT NULL)
SELECT appid, fetched_at, fandom_name, fic_count, avg_per_tag, med_per_tag, ccu_per_tag
FROM (WITH games_raw AS (FROM latest) FROM {{linked_games}}) JOIN latest USING (appid)
