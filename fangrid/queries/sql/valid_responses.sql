SELECT DISTINCT page, attempt, payload
FROM catalog_pages
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
