WITH texts AS (SELECT word_count AS text FROM works_raw),
works AS (
    SELECT
        creation_date || word_count || tags IS NULL AS work_incomplete,
        NOT regexp_full_match(creation_date, '\d{4}-\d{2}-\d{2}') OR creation_date < '0001'
            OR (creation_date IS NOT NULL AND TRY_CAST(creation_date AS DATE) IS NULL) AS work_bad_date,
        word_count IS NOT NULL AND (number IS NULL OR number < 0) AS work_bad_word_count,
        len([t FOR t IN string_split(tags, '+') IF NOT regexp_full_match(t, '\d+')]) > 0 AS work_bad_token,
        list_unique([t FOR t IN string_split(tags, '+') IF t <> ''])
            < len([t FOR t IN string_split(tags, '+') IF t <> '']) AS work_repeated_token,
        row_number() OVER (PARTITION BY creation_date, language, restricted, complete, word_count, tags) > 1
            AS work_repeated_row
    FROM works_raw LEFT JOIN {{numeric_texts}} ON text = word_count
),
tags AS (
    SELECT type = 'Fandom' AND name IS NULL AS tag_unnamed_fandom,
        merger_id NOT IN (SELECT id FROM tags_raw) AS tag_unknown_merger
    FROM tags_raw
),
games AS (
    SELECT appid NOT IN (SELECT appid FROM {{clean_games}}) AS game_incomplete,
        NOT regexp_full_match(replace(owners, ',', ''), '\d+ *\.\. *\d+') AS game_bad_owners
    FROM games_raw
),
verdicts AS (
    FROM works UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(*)))
    UNION ALL FROM tags UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(*)))
    UNION ALL FROM games UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(*)))
)
SELECT r.rule, count(*) FILTER (broken) AS bad_rows, count(v.rule) AS table_rows
FROM (
    SELECT unnest(['work_incomplete', 'work_bad_date', 'work_bad_word_count', 'work_bad_token', 'work_repeated_token',
        'work_repeated_row', 'tag_unnamed_fandom', 'tag_unknown_merger', 'game_incomplete', 'game_bad_owners']) AS rule
) r
LEFT JOIN verdicts v ON v.rule = r.rule
GROUP BY r.rule
