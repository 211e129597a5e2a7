SELECT attempt_id, course, mark,
       (SELECT avg(mark) FROM attempts other WHERE other.course = own.course) AS course_mean
FROM attempts own
WHERE mark > (SELECT avg(mark) FROM attempts other WHERE other.course = own.course)
  AND name IN (SELECT name FROM learners)
  AND EXISTS (FROM feedback_forms WHERE feedback_forms.attempt_id = own.attempt_id)
