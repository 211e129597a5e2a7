SELECT attempt_id, name, started_at::DATE AS day, coalesce(mark, 0) AS mark,
       CASE WHEN study_hours IS NULL THEN 0 WHEN isfinite(study_hours) THEN study_hours END
           AS study_hours,
       coalesce(passed, false) AS passed
FROM attempts
