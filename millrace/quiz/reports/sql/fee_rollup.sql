WITH rows AS (
    SELECT subject, attempts.course, date_trunc('month', started_at)::DATE AS month, fee
    FROM attempts LEFT JOIN courses USING (course)
), levels AS (
    SELECT 'course' AS level, subject, course, NULL::DATE AS month, fee FROM rows
    UNION ALL SELECT 'subject', subject, NULL, NULL, fee FROM rows
    UNION ALL SELECT 'month', NULL, NULL, month, fee FROM rows
    UNION ALL SELECT 'all', NULL, NULL, NULL, fee FROM rows
)
SELECT level, subject, course, month, count(*) AS attempts, sum(fee)::DECIMAL(20,2) AS fees
FROM levels GROUP BY ALL
