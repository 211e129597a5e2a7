SELECT date_trunc('minute', arrived_at) AS batch_start,
       time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(back) AS window_start,
       count(*) AS events, count(DISTINCT name) AS people, sum(amount)::DECIMAL(20,2) AS amount
FROM activity CROSS JOIN (VALUES (0), (5)) earlier(back)
GROUP BY 1, 2
