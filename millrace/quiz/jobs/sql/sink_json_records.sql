SELECT attempt_id,
       '{' || concat_ws(',',
           '"attempt_id":' || attempt_id,
           '"name":' || to_json(name),
           '"day":"' || started_at::DATE || '"',
           '"mark":' || mark,
           '"passed":' || passed,
           '"points":' || to_json([answer.points FOR answer IN answers])) || '}' AS record
FROM attempts
