WITH elements AS (
    SELECT message_id, unnest(score) AS points, generate_subscripts(score, 1) - 1 AS position
    FROM (SELECT DISTINCT message_id, score FROM scores)
), good AS (
    SELECT *, position - row_number() OVER (PARTITION BY message_id ORDER BY position) AS run
    FROM elements WHERE points >= 60
)
SELECT message_id, min(position)::INT AS start_position, count(*)::INT AS run_length,
       sum(points)::BIGINT AS run_total
FROM good GROUP BY message_id, run
