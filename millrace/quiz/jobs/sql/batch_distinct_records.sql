SELECT date_trunc('second', arrived_at) AS batch_start, name, age, score, count(*) AS copies
FROM scores GROUP BY ALL
