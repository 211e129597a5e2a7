SELECT message_id, unnest(if(len(score) = 0, [NULL], range(len(score))))::INT AS position, name,
       unnest(score) AS points
FROM (SELECT DISTINCT * FROM scores)
