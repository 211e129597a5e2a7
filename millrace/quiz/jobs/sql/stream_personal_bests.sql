SELECT message_id, name, best, max(best) OVER earlier AS previous_best,
       count(*) OVER earlier AS records_before
FROM (SELECT DISTINCT message_id, arrived_at, name, list_max(score) AS best FROM scores)
WHERE best IS NOT NULL
WINDOW earlier AS (PARTITION BY name ORDER BY arrived_at, message_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY previous_best IS NULL OR best > previous_best
