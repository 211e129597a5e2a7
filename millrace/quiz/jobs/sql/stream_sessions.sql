WITH gaps AS (
    SELECT *, epoch(event_time - lag(event_time) OVER (PARTITION BY name ORDER BY event_time)) AS gap
    FROM on_time
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY name ORDER BY event_time) AS session
    FROM gaps
)
SELECT name, min(event_time) AS session_start, max(event_time) AS last_event, count(*) AS events,
       sum(amount)::DECIMAL(20,2) AS amount
FROM numbered GROUP BY name, session
