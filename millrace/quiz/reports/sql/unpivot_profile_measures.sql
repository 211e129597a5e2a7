SELECT message_id, 'age' AS measure, age::BIGINT AS value FROM profiles
UNION SELECT message_id, 'points', points FROM profiles
UNION SELECT message_id, 'tags', json_array_length(doc -> 'tags')::BIGINT FROM profiles
UNION SELECT message_id, 'counters.' || unnest(json_keys(doc -> 'counters')),
             trunc(unnest(doc ->> '$.counters.*')::DOUBLE)::BIGINT
      FROM profiles
