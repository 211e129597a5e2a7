SELECT name, doc ->> '$.name' AS reply_name, doc ->> '$.city' AS city, doc ->> '$.error' AS error,
       doc ->> '$.school.code' AS school_code, doc ->> '$.badges[0]' AS first_badge,
       if(json_type(doc, '$.badges') = 'ARRAY', json_array_length(doc, '$.badges'), NULL)::INT
           AS badges
FROM (SELECT name, try_cast(body AS JSON) AS doc FROM lookup_replies)
