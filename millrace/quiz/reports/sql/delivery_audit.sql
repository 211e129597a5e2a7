WITH steps AS (
    SELECT *, greatest(0, offset_no - 1
        - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)) AS gap
    FROM stored
)
SELECT topic, partition_no, count(*) AS deliveries,
       count(*) - count(DISTINCT message_id) AS redelivered,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS lost, max(gap) AS longest_gap
FROM steps GROUP BY ALL
