SELECT name, tier,
       (SELECT count(*) FROM attempts a WHERE a.name = l.name) AS attempts,
       (SELECT sum(fee)::DECIMAL(20,2) FROM attempts a WHERE a.name = l.name) AS fees,
       (SELECT max(started_at) FROM attempts a WHERE a.name = l.name) AS last_started,
       (SELECT count(DISTINCT form_id) FROM attempts a JOIN feedback_forms USING (attempt_id)
        WHERE a.name = l.name) AS forms
FROM learners l
