SELECT message_id, doc ->> 'name' AS name,
       try_cast(trunc(try_cast(doc ->> 'age' AS DOUBLE)) AS INT) AS age,
       try_cast(doc ->> 'score' AS INT[]) AS score
FROM checked
WHERE topic = 'score_messages' AND reason = 'wrong_type' AND field = 'score'
  AND regexp_full_match(doc ->> 'score', '\[(-?(0|[1-9]\d{0,8})(, ?-?(0|[1-9]\d{0,8}))*)?\]')
