SELECT form_id, feedback_forms.attempt_id, body, mark, fee, started_at, title
FROM feedback_forms LEFT JOIN attempts USING (attempt_id) LEFT JOIN courses USING (course)
