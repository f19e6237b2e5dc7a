WITH members AS (
    SELECT page, attempt, is_used, unnest(json_keys(payload)) AS key, unnest(json_extract(payload, '$.*')) AS value,
        (generate_subscripts(json_keys(payload), 1) - 1)::INT AS entry_no
    FROM (SELECT *, attempt = min(attempt) OVER (PARTITION BY page) AS is_used FROM {{valid_responses}})
)
SELECT
    CASE
        WHEN coalesce((value -> 'appid')::VARCHAR, 'null') NOT IN ('null', '""', '0', '0.0') THEN value ->> 'appid'
        WHEN regexp_full_match(key, '\d+') THEN coalesce(nullif(ltrim(key, '0'), ''), '0')
        ELSE key
    END AS appid,
    page, attempt, entry_no, is_used, value,
    value ->> 'name' AS name, value ->> 'owners' AS owners, value ->> 'price' AS price
FROM members
WHERE json_type(value) = 'OBJECT'
