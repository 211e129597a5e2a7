SELECT attempt_id, band_id, mark, scheme, grade
FROM attempts
JOIN grade_bands ON coalesce(mark >= low_mark, true) AND coalesce(mark < high_mark, true)
WHERE mark IS NOT NULL
