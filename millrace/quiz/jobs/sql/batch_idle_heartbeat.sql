WITH minutes AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS batch_start
    FROM (SELECT DISTINCT arrived_at::DATE::TIMESTAMP AS day FROM score_messages)
)
SELECT batch_start, count(name) AS records, count(DISTINCT name) AS people,
       max(age) AS max_age, avg(age) AS mean_age
FROM minutes LEFT JOIN scores ON date_trunc('minute', arrived_at) = batch_start
GROUP BY batch_start
