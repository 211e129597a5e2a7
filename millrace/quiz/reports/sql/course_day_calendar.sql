WITH days AS (
    SELECT unnest(range(month, month + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT date_trunc('month', started_at) AS month FROM attempts)
), grid AS (
    SELECT course, unnest((SELECT list(day) FROM days)) AS day FROM courses
)
SELECT grid.course, day, count(attempt_id) AS attempts,
       coalesce(sum(fee), 0)::DECIMAL(20,2) AS fees
FROM grid LEFT JOIN attempts ON attempts.course = grid.course AND started_at::DATE = day
GROUP BY ALL
