WITH once AS (SELECT DISTINCT * FROM on_time)
SELECT s.message_id AS start_id, u.message_id AS submit_id, s.name, s.course,
       epoch(u.event_time - s.event_time)::BIGINT AS seconds_taken
FROM (FROM once WHERE action = 'start') s
LEFT JOIN (FROM once WHERE action = 'submit') u
  ON u.name = s.name AND u.course = s.course
 AND u.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 1800 SECOND
