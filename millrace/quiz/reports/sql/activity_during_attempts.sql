SELECT attempt_id, count(*) AS events, count(*) FILTER (action = 'hint') AS hints,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM attempts
JOIN (SELECT DISTINCT * FROM activity) events
  ON events.name = attempts.name AND event_time BETWEEN started_at AND finished_at
GROUP BY attempt_id
