WITH results AS (
    SELECT DISTINCT message_id, date_trunc('second', arrived_at) AS batch_start, name, age, total
    FROM scores
)
SELECT own.message_id, own.batch_start, own.total, count(peer.name) AS peers,
       count(*) FILTER (peer.total < own.total) AS beaten, max(peer.total) AS best_peer_total
FROM results own
LEFT JOIN results peer
  ON peer.batch_start = own.batch_start AND peer.age = own.age AND peer.name <> own.name
GROUP BY ALL
