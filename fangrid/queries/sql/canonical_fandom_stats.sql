WITH held AS (
    SELECT coalesce(root_id, id) AS root_id, fandom_id, words,
        row_number() OVER (PARTITION BY coalesce(root_id, id), work) AS nth
    FROM {{work_fandoms}} JOIN {{resolve_tag_mergers}} ON id = fandom_id
)
SELECT root_id, name AS root_name, count(DISTINCT fandom_id) AS tag_count, count(*) FILTER (nth = 1) AS work_count,
    avg(words) FILTER (nth = 1) AS avg_word_count
FROM held JOIN tags_raw ON id = root_id
GROUP BY root_id, name
