WITH timed AS (SELECT date_trunc('minute', arrived_at) AS batch_start, * FROM activity)
SELECT batch_start, name, course, s.event_id AS submit_event, p.event_id AS pay_event,
       p.amount AS paid
FROM (FROM timed WHERE action = 'submit') s
FULL JOIN (FROM timed WHERE action = 'pay') p USING (batch_start, name, course)
