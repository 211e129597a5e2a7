-- The three topics decoded in DuckDB; every cross-check statement can select from these tables.
WITH stored AS (
    SELECT 'score_messages' AS topic, * FROM score_messages
    UNION ALL SELECT 'activity_messages', * FROM activity_messages
    UNION ALL SELECT 'profile_messages', * FROM profile_messages
), declared (topic, position, field, token) AS (
    VALUES ('score_messages', 1, 'name', 'string'),
           ('score_messages', 2, 'age', 'int'),
           ('score_messages', 3, 'score', 'array<int>'),
           ('activity_messages', 1, 'event_id', 'long'),
           ('activity_messages', 2, 'name', 'string'),
           ('activity_messages', 3, 'event_time', 'timestamp'),
           ('activity_messages', 4, 'action', 'string'),
           ('activity_messages', 5, 'course', 'string'),
           ('activity_messages', 6, 'amount', 'decimal(10,2)'),
           ('activity_messages', 7, 'attrs', 'map<string, string>'),
           ('profile_messages', 1, 'name', 'string'),
           ('profile_messages', 2, 'city', 'string'),
           ('profile_messages', 3, 'age', 'int'),
           ('profile_messages', 4, 'points', 'long'),
           ('profile_messages', 5, 'rating', 'float'),
           ('profile_messages', 6, 'balance', 'double'),
           ('profile_messages', 7, 'active', 'boolean'),
           ('profile_messages', 8, 'legacy', 'null'),
           ('profile_messages', 9, 'joined', 'date'),
           ('profile_messages', 10, 'settings', 'object'),
           ('profile_messages', 11, 'score', 'array<int>'),
           ('profile_messages', 12, 'tags', 'array<string>'),
           ('profile_messages', 13, 'labels', 'map<string, string>'),
           ('profile_messages', 14, 'counters', 'map<string, int>'),
           ('profile_messages', 15, 'extras', 'map<string, object>'),
           ('profile_messages', 16, 'devices', 'array<map<string, string>>')
), objects AS (
    SELECT DISTINCT topic, message_id, arrived_at, try_cast(payload AS JSON) AS doc
    FROM stored
    WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'
), members AS (
    SELECT topic, message_id, arrived_at, unnest(json_keys(doc)) AS field,
           unnest(doc -> '$.*') AS value
    FROM objects
), member_parts AS (
    SELECT *, coalesce(json_type(value), 'NULL') AS kind, value ->> '$' AS text,
           '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?' AS number,
           CASE kind WHEN 'ARRAY' THEN value ->> '$[*]'
                     WHEN 'OBJECT' THEN value ->> '$.*'
                     ELSE [text] END AS items,
           len(list_filter(items, lambda item: item IS NOT NULL AND NOT (
               regexp_full_match(item, number)
               AND try_cast(trunc(try_cast(item AS DOUBLE)) AS INT) IS NOT NULL))) = 0 AS all_ints
    FROM members
), faults AS (
    SELECT objects.topic, objects.message_id, position, declared.field,
           CASE WHEN coalesce(kind, 'NULL') = 'NULL'
                THEN if(token IN ('null', 'map<string, string>'), NULL, 'missing')
                WHEN NOT coalesce(CASE token
                    WHEN 'int' THEN kind NOT IN ('ARRAY', 'OBJECT') AND all_ints
                    WHEN 'long' THEN regexp_full_match(text, number)
                        AND try_cast(trunc(try_cast(text AS DECIMAL(38,9))) AS BIGINT) IS NOT NULL
                    WHEN 'float' THEN regexp_full_match(text, number)
                        AND isfinite(try_cast(text AS FLOAT))
                    WHEN 'double' THEN regexp_full_match(text, number)
                        AND isfinite(try_cast(text AS DOUBLE))
                    WHEN 'decimal(10,2)' THEN regexp_full_match(text, number)
                        AND try_cast(text AS DECIMAL(10,2)) IS NOT NULL
                    WHEN 'boolean' THEN text IN ('true', 'false')
                    WHEN 'date' THEN strftime(try_cast(text AS DATE), '%Y-%m-%d') = text
                    WHEN 'timestamp'
                        THEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
                    WHEN 'array<int>' THEN kind = 'ARRAY' AND all_ints
                    WHEN 'array<string>' THEN kind = 'ARRAY'
                    WHEN 'map<string, string>' THEN kind = 'OBJECT'
                    WHEN 'map<string, int>' THEN kind = 'OBJECT' AND all_ints
                    WHEN 'map<string, object>' THEN kind = 'OBJECT'
                    WHEN 'array<map<string, string>>' THEN kind = 'ARRAY'
                        AND list_has_all(['OBJECT', 'NULL'], json_type(value, '$[*]'))
                    ELSE true END, false)
                THEN 'wrong_type' END AS reason
    FROM objects
    JOIN declared USING (topic)
    LEFT JOIN member_parts USING (topic, message_id, field)
), first_faults AS (
    SELECT topic, message_id, arg_min(reason, position) AS fault, arg_min(field, position) AS field
    FROM faults WHERE reason IS NOT NULL GROUP BY ALL
), checked AS (
    SELECT stored.*, doc, field,
           CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
                WHEN doc IS NULL THEN 'malformed'
                ELSE fault END AS reason
    FROM stored
    LEFT JOIN objects USING (topic, message_id)
    LEFT JOIN first_faults USING (topic, message_id)
), scores AS (
    SELECT message_id, arrived_at, doc ->> 'name' AS name,
           try_cast(trunc(try_cast(doc ->> 'age' AS DOUBLE)) AS INT) AS age,
           [try_cast(trunc(try_cast(s AS DOUBLE)) AS INT) FOR s IN (doc ->> '$.score[*]')] AS score,
           coalesce(list_sum(score), 0)::BIGINT AS total
    FROM checked WHERE topic = 'score_messages' AND reason IS NULL
), activity AS (
    SELECT message_id, arrived_at,
           try_cast(trunc(try_cast(doc ->> 'event_id' AS DECIMAL(38,9))) AS BIGINT) AS event_id,
           doc ->> 'name' AS name, try_cast(doc ->> 'event_time' AS TIMESTAMP) AS event_time,
           doc ->> 'action' AS action, doc ->> 'course' AS course,
           try_cast(doc ->> 'amount' AS DECIMAL(10,2)) AS amount, doc ->> '$.attrs.os' AS os
    FROM checked WHERE topic = 'activity_messages' AND reason IS NULL
), on_time AS (
    SELECT * FROM activity WHERE abs(epoch_us(arrived_at) - epoch_us(event_time)) <= 600000000
), profiles AS (
    SELECT message_id, arrived_at, doc, doc ->> 'name' AS name, doc ->> 'city' AS city,
           try_cast(trunc(try_cast(doc ->> 'age' AS DOUBLE)) AS INT) AS age,
           try_cast(trunc(try_cast(doc ->> 'points' AS DECIMAL(38,9))) AS BIGINT) AS points,
           try_cast(doc ->> 'rating' AS FLOAT) AS rating,
           try_cast(doc ->> 'balance' AS DOUBLE) AS balance,
           (doc ->> 'active') = 'true' AS active, try_cast(doc ->> 'joined' AS DATE) AS joined
    FROM checked WHERE topic = 'profile_messages' AND reason IS NULL
), profile_changes AS (
    SELECT name, arrived_at, message_id, false AS deleted, city, points FROM profiles
    UNION
    SELECT msg_key, arrived_at, message_id, true, NULL, NULL
    FROM profile_messages WHERE payload IS NULL AND msg_key IS NOT NULL
)
