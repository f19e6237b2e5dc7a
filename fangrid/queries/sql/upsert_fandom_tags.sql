SELECT id, name, canonical, cached_count, merger_id, dump_date
FROM (FROM tags_raw UNION ALL BY NAME FROM tag_updates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dump_date DESC NULLS LAST) = 1
    AND type = 'Fandom' AND name IS NOT NULL
