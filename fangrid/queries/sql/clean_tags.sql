SELECT id, name, canonical, cached_count, merger_id FROM tags_raw WHERE type = 'Fandom' AND name IS NOT NULL
