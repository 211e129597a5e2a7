SELECT course,
       (row_number() OVER (
           PARTITION BY course ORDER BY mark DESC, started_at NULLS LAST, attempt_id))::INT AS place,
       attempt_id, name, mark
FROM attempts WHERE course IS NOT NULL AND mark IS NOT NULL QUALIFY place <= 3
