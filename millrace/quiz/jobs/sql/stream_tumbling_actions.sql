SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
       action, count(*) AS events, sum(amount)::DECIMAL(20,2) AS amount
FROM on_time GROUP BY ALL
