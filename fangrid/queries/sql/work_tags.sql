-- Each work with each known tag that it holds, once.
SELECT DISTINCT w.*, t.type, t.name FROM {{work_tokens}} w JOIN tags_raw t ON t.id = w.token
