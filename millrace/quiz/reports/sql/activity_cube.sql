SELECT grouping(day, action, os)::INT AS rolled_up, day, action, os, count(*) AS events,
       count(DISTINCT name) AS people, sum(amount)::DECIMAL(20,2) AS amount
FROM (SELECT *, event_time::DATE AS day FROM activity)
GROUP BY CUBE (day, action, os) HAVING count(*) > 0
