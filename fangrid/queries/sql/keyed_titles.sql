-- The two keys of each distinct value in the relation `titles(title)`, which the including statement defines.
SELECT title, keys[1] AS title_key, keys[2] AS main_key
FROM (
    SELECT title, [
        trim(regexp_replace(
            regexp_replace(lower(replace(part, 'İ', 'i ')), '\([^)\n\r\x{85}\x{2028}\x{2029}]*\)', '', 'g'),
            '[^a-z0-9]+', ' ', 'g'
        ))
        FOR part IN [title, split_part(title, ':', 1)]
    ] AS keys
    FROM (SELECT DISTINCT title FROM titles)
)
