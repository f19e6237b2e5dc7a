-- The 15 typed fields of each JSON object in the relation `records(record, ...)` of the including statement.
SELECT * EXCLUDE (record, t, n),
    n[1] AS appid, t[1] AS name, t[2] AS developer, t[3] AS publisher, t[4] AS price, t[5] AS initialprice,
    n[2] AS discount, t[6] AS owners, n[3] AS average_forever, n[4] AS average_2weeks, n[5] AS median_forever,
    n[6] AS median_2weeks, n[7] AS ccu, n[8] AS positive, n[9] AS negative
FROM (
    SELECT *,
        [
            CASE WHEN json_type(record, f) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN json_extract_string(record, f) END
            FOR f IN ['name', 'developer', 'publisher', 'price', 'initialprice', 'owners']
        ] AS t,
        [
            TRY_CAST(regexp_extract(json_extract_string(record, f), '^-?\d+$') AS BIGINT)
            FOR f IN ['appid', 'discount', 'average_forever', 'average_2weeks', 'median_forever', 'median_2weeks',
                'ccu', 'positive', 'negative']
        ] AS n
    FROM records
)
