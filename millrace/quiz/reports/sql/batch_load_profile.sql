SELECT topic, batch_seconds, count(*) AS batches, avg(messages) AS mean_messages,
       quantile_cont(messages, 0.99) AS p99_messages, max(messages) AS peak_messages,
       coalesce(max(bytes), 0)::BIGINT AS peak_bytes
FROM (
    SELECT topic, batch_seconds, count(*) AS messages, sum(strlen(payload)) AS bytes
    FROM (SELECT *, unnest([1, 5, 60]) AS batch_seconds FROM stored)
    GROUP BY topic, batch_seconds, floor(epoch(arrived_at) / batch_seconds)
)
GROUP BY ALL
