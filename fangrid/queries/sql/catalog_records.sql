-- The ingested games; `value` is the record as it stood in the payload.
SELECT appid, page, entry_no, name, owners, price, value
FROM {{page_records}}
WHERE is_used
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY page, entry_no) = 1
