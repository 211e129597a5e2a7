WITH streamed AS (
    SELECT name, course, event_time::DATE AS day, count(DISTINCT message_id) AS submissions
    FROM activity WHERE action = 'submit' GROUP BY ALL
), finished AS (
    SELECT name, course, finished_at::DATE AS day, count(*) AS archived
    FROM attempts WHERE name IS NOT NULL AND course IS NOT NULL AND finished_at IS NOT NULL
    GROUP BY ALL
)
SELECT name, course, day, submissions, archived,
       CASE WHEN archived IS NULL THEN 'topic_only' WHEN submissions IS NULL THEN 'archive_only'
            WHEN submissions = archived THEN 'equal' ELSE 'differs' END AS status
FROM streamed FULL JOIN finished USING (name, course, day)
