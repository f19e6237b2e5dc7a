SELECT coalesce(n.appid, o.appid::VARCHAR) AS appid,
    CASE WHEN o.appid IS NULL THEN 'added' WHEN n.appid IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.name AS old_name, n.name AS new_name, o.price AS old_price, n.price AS new_price,
    o.owners AS old_owners, n.owners AS new_owners
FROM games_raw o FULL JOIN {{catalog_records}} n ON n.appid = o.appid::VARCHAR
WHERE change_kind <> 'changed' OR old_name IS DISTINCT FROM new_name OR old_price IS DISTINCT FROM new_price
    OR old_owners IS DISTINCT FROM new_owners
