SELECT message_id, scores.name, age, coalesce(if(status IS NULL, NULL, body), '') AS reply
FROM scores LEFT JOIN lookup_replies USING (name)
