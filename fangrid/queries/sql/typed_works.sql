-- Cleaned works with their parsed values. Equal works are interchangeable, so their numbering is repeatable.
WITH texts AS (SELECT word_count AS text FROM works_raw)
SELECT w.*,
    row_number() OVER (ORDER BY creation_date, language, complete, word_count, tags) AS work,
    number AS words,
    CASE WHEN regexp_full_match(creation_date, '\d{4}-\d{2}-\d{2}') AND creation_date >= '0001'
        THEN TRY_CAST(creation_date AS DATE) END AS created_on,
    lower(language) AS language_clean,
    CASE lower(complete) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_complete
FROM {{clean_works}} w
LEFT JOIN {{numeric_texts}} ON text = word_count
