SELECT appid, page, attempt, name, owners, price
FROM {{page_records}}
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY page, attempt, entry_no) = 1
