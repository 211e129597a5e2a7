SELECT attempt_id, course, started_at, count(*) OVER frame AS attempts_last_hour,
       coalesce(sum(fee) OVER frame, 0)::DECIMAL(20,2) AS fees_last_hour
FROM attempts WHERE course IS NOT NULL AND started_at IS NOT NULL
WINDOW frame AS (PARTITION BY course ORDER BY started_at RANGE INTERVAL 3600 SECOND PRECEDING)
