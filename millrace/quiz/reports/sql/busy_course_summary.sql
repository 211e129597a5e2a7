SELECT course, count(*) AS attempts, count(mark) AS marked, count(DISTINCT name) AS people,
       count(DISTINCT channel) AS channels, count(DISTINCT started_at::DATE) AS days,
       avg(mark) AS mean_mark, sum(fee)::DECIMAL(20,2) AS fees,
       sum(DISTINCT fee)::DECIMAL(20,2) AS distinct_fees
FROM attempts GROUP BY course HAVING count(DISTINCT name) >= 5
