WITH latest AS {{latest_games}}
SELECT coalesce(o.rating_engagement_combo, 'none') AS old_combo,
    coalesce(n.rating_engagement_combo, 'none') AS new_combo,
    count(*) AS game_count
FROM {{joined_analysis}} o FULL JOIN (WITH games_raw AS (FROM latest) FROM {{joined_analysis}}) n USING (appid)
GROUP BY 1, 2
