WITH batched AS (
    SELECT DISTINCT message_id, date_trunc('minute', arrived_at) AS batch_start, event_time
    FROM activity
), marked AS (
    SELECT *, max(event_time) OVER (
        ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) - INTERVAL 600 SECOND AS watermark
    FROM batched
)
SELECT *, epoch(watermark - event_time)::BIGINT AS seconds_behind
FROM marked WHERE event_time < watermark
