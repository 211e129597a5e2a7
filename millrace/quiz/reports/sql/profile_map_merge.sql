WITH layered AS (
    SELECT DISTINCT message_id, list_append(doc -> '$.devices[*]', doc -> 'labels') AS maps
    FROM profiles
), layers AS (
    SELECT message_id, unnest(maps) AS map, unnest(range(len(maps), 0, -1)) AS from_last FROM layered
), entries AS (
    SELECT *, unnest(json_keys(map)) AS property, unnest(map ->> '$.*') AS text FROM layers
)
SELECT message_id, property, arg_min(text, from_last) AS value,
       if(min(from_last) = 1, 'labels', 'devices') AS origin, (count(*) - 1)::INT AS overridden
FROM entries WHERE text IS NOT NULL GROUP BY ALL
