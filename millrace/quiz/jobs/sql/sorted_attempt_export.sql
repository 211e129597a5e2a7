SELECT attempt_id,
       row_number() OVER (ORDER BY mark DESC NULLS LAST, course NULLS FIRST, attempt_id) AS position,
       mark, course
FROM attempts
