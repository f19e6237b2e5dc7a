WITH changes AS (
    SELECT *, cents IS DISTINCT FROM lag(cents) OVER (PARTITION BY appid ORDER BY fetched_at) AS is_change
    FROM {{priced_snapshots}}
    WHERE cents IS NOT NULL
)
SELECT appid, min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER (PARTITION BY appid ORDER BY run) AS valid_to,
    cents / 100 AS price_usd, count(*) AS snapshot_count, avg(ccu) AS avg_ccu
FROM (SELECT *, sum(is_change::INT) OVER (PARTITION BY appid ORDER BY fetched_at) AS run FROM changes)
GROUP BY appid, run, cents
