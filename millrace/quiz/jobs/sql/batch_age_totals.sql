SELECT date_trunc('second', arrived_at) AS batch_start, age, count(*) AS records,
       sum(total)::BIGINT AS total, max(list_max(score)) AS best
FROM scores GROUP BY 1, 2
