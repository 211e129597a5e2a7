SELECT province, subject, count(*) FILTER (action = 'pay') AS payments,
       count(*) FILTER (action = 'refund') AS refunds, sum(amount)::DECIMAL(20,2) AS net_amount,
       count(DISTINCT name) FILTER (action = 'pay') AS payers
FROM (SELECT DISTINCT * FROM activity WHERE action IN ('pay', 'refund'))
JOIN learners USING (name) JOIN cities USING (city) JOIN courses USING (course)
GROUP BY ALL
