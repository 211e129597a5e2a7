SELECT date_trunc('second', arrived_at) AS batch_start, name, age, total,
       avg(total) OVER batch AS batch_mean
FROM scores WINDOW batch AS (PARTITION BY date_trunc('second', arrived_at))
QUALIFY total::HUGEINT * count(*) OVER batch > sum(total) OVER batch
