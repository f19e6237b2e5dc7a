SELECT appid, date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS snapshot_count, avg(ccu) AS avg_ccu,
    max(ccu) AS peak_ccu, min(cents) / 100 AS min_price_usd
FROM {{priced_snapshots}}
GROUP BY 1, 2
