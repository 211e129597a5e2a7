SELECT event_id, event_time, message_id, name, action, course, amount
FROM on_time
QUALIFY row_number() OVER (PARTITION BY event_id, event_time ORDER BY arrived_at, message_id) = 1
