SELECT attempt_id, name, course, channel, mark
FROM attempts
WHERE (mark BETWEEN 50 AND 65 OR finished_at IS NULL)
  AND regexp_full_match(course, '[A-Z]{3}-[0-9]{3}') AND course[:3] NOT IN ('DRA', 'HIS')
  AND NOT starts_with(name, 'guest') AND channel IS DISTINCT FROM 'paper'
