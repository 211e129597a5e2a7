WITH tokens AS (
    SELECT form_id, unnest(words) AS token, unnest(range(len(words))) AS position
    FROM (SELECT form_id, regexp_extract_all(body, '[\pL\pM\p{Nd}]+') AS words FROM feedback_forms)
)
SELECT lower(token) AS word, count(*) AS occurrences, count(DISTINCT form_id) AS forms,
       min(position)::INT AS earliest_position
FROM tokens GROUP BY word
