WITH valid AS {{valid_responses}}
SELECT DISTINCT page, attempt, fetched_at,
    CASE coalesce(regexp_extract(payload, '[^\s\x0B]'), '')
        WHEN '' THEN 'empty' WHEN '<' THEN 'markup' WHEN '{' THEN 'broken_object' ELSE 'not_an_object'
    END AS reason,
    page IN (SELECT page FROM valid) AS recovered
FROM catalog_pages ANTI JOIN valid USING (page, attempt)
