SELECT topic, doc ->> 'name' AS name,
       try_cast(trunc(try_cast(doc ->> 'age' AS DOUBLE)) AS INT) AS age,
       [try_cast(trunc(try_cast(s AS DOUBLE)) AS INT) FOR s IN (doc ->> '$.score[*]')] AS score
FROM checked
ANTI JOIN (FROM faults WHERE reason IS NOT NULL AND field IN ('name', 'age', 'score'))
    USING (topic, message_id)
WHERE topic IN ('score_messages', 'profile_messages') AND doc IS NOT NULL
