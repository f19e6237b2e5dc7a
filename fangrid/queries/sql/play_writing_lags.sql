WITH all_works AS (
    SELECT *, CASE WHEN regexp_full_match(creation_date, '\d{4}-\d{2}-\d{2}') AND creation_date >= '0001'
        THEN date_trunc('week', TRY_CAST(creation_date AS DATE))::DATE END AS week
    FROM (FROM works_raw UNION ALL BY NAME FROM {{load_work_lines}})
),
writing AS (
    SELECT name AS fandom_name, week, count(*) AS works
    FROM (SELECT week, unnest(string_split(tags, '+')) AS id FROM all_works WHERE word_count IS NOT NULL)
    JOIN {{clean_tags}} USING (id)
    GROUP BY ALL
),
plays AS (
    SELECT appid, fandom_name, date_trunc('week', fetched_at)::DATE AS played, avg(ccu) AS play
    FROM (SELECT DISTINCT appid, fetched_at, ccu FROM game_snapshots) JOIN {{link_titles}} USING (appid)
    WHERE tag_norm <> '' AND ccu IS NOT NULL
    GROUP BY ALL
),
lags AS (SELECT unnest(range(-4, 5))::INT AS lag_weeks),
pairs AS (
    SELECT lag_weeks, appid,
        if(min(play) OVER game < max(play) OVER game, play - avg(play) OVER game, 0) AS x,
        coalesce(works, 0) - avg(coalesce(works, 0)) OVER game AS y
    FROM (SELECT *, played + 7 * lag_weeks AS week FROM plays, lags) LEFT JOIN writing USING (fandom_name, week)
    WHERE week IN (SELECT week FROM all_works)
    WINDOW game AS (PARTITION BY lag_weeks, appid)
)
SELECT lag_weeks, count(DISTINCT appid) AS game_count, count(appid) AS pair_count,
    sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0) AS correlation
FROM lags LEFT JOIN pairs USING (lag_weeks)
GROUP BY lag_weeks
