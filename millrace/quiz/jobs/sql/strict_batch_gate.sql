SELECT date_trunc('second', arrived_at) AS batch_start, count(*) AS messages,
       count(reason) AS invalid, min(message_id) FILTER (reason IS NOT NULL) AS first_invalid_id,
       if(count(reason) = 0, count(*), 0) AS written
FROM checked WHERE topic = 'score_messages' GROUP BY 1
