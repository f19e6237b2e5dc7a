WITH all_works AS (FROM works_raw UNION ALL BY NAME FROM {{load_work_lines}})
SELECT year(created_on)::INT AS creation_year, created_on AS creation_date, language_clean, is_complete,
    words AS word_count, [t FOR t, place IN tokens IF t <> '' AND list_position(tokens, t) = place] AS tag_ids
FROM (WITH works_raw AS (FROM all_works) SELECT *, string_split(tags, '+') AS tokens FROM {{typed_works}})
WHERE created_on IS NOT NULL
