WITH opened AS (
    SELECT name, course, min(event_time) AS reached FROM activity WHERE action = 'open' GROUP BY ALL
), started AS (
    SELECT name, course, min(event_time) AS reached FROM activity JOIN opened USING (name, course)
    WHERE action = 'start' AND event_time >= opened.reached GROUP BY ALL
), submitted AS (
    SELECT name, course, min(event_time) AS reached FROM activity JOIN started USING (name, course)
    WHERE action = 'submit' AND event_time >= started.reached GROUP BY ALL
), paid AS (
    SELECT name, course, min(event_time) AS reached FROM activity JOIN submitted USING (name, course)
    WHERE action = 'pay' AND event_time >= submitted.reached GROUP BY ALL
)
SELECT course, count(*) AS opened, count(started.reached) AS started,
       count(submitted.reached) AS submitted, count(paid.reached) AS paid,
       count(paid.reached) / count(*) AS conversion
FROM opened
LEFT JOIN started USING (name, course)
LEFT JOIN submitted USING (name, course)
LEFT JOIN paid USING (name, course)
GROUP BY course
