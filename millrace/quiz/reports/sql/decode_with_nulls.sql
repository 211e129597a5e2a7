WITH unfit AS (
    SELECT topic, message_id, list(field) AS fields FROM faults WHERE reason IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT message_id, doc ->> 'name' AS name,
       if(list_contains(fields, 'age'), NULL,
          try_cast(trunc(try_cast(doc ->> 'age' AS DOUBLE)) AS INT)) AS age,
       if(list_contains(fields, 'score'), NULL,
          [try_cast(trunc(try_cast(s AS DOUBLE)) AS INT) FOR s IN (doc ->> '$.score[*]')]) AS score,
       doc IS NOT NULL AS is_record, reason IS NULL AS valid
FROM checked LEFT JOIN unfit USING (topic, message_id)
WHERE topic = 'score_messages'
