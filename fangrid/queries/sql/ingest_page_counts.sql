SELECT page, attempts, used_attempt, coalesce(found, 0) AS records, coalesce(added, 0) AS new_games,
    (sum(coalesce(added, 0)) OVER (ORDER BY page))::BIGINT AS total_games
FROM (SELECT page, count(DISTINCT attempt) AS attempts FROM catalog_pages GROUP BY page)
LEFT JOIN (SELECT page, min(attempt) AS used_attempt FROM {{valid_responses}} GROUP BY page) USING (page)
LEFT JOIN (SELECT page, count(*) AS found FROM {{page_records}} WHERE is_used GROUP BY page) USING (page)
LEFT JOIN (SELECT page, count(*) AS added FROM {{catalog_records}} GROUP BY page) USING (page)
