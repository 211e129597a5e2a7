SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start, course,
       count(*) AS events, count(*) FILTER (action = 'submit') AS submits,
       sum(amount)::DECIMAL(20,2) AS amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM activity) GROUP BY ALL
