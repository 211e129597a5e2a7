SELECT name, course,
       coalesce(list(mark ORDER BY started_at, attempt_id) FILTER (mark IS NOT NULL), []) AS marks,
       coalesce(list_sort(list(DISTINCT channel) FILTER (channel IS NOT NULL)), []) AS channels,
       marks[1] AS first_mark, marks[-1] AS last_mark
FROM attempts WHERE name IS NOT NULL AND course IS NOT NULL AND started_at IS NOT NULL
GROUP BY name, course
