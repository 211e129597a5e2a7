SELECT attempt_id, course, mark, row_number() OVER by_id AS place,
       rank() OVER by_mark AS shared_place, dense_rank() OVER by_mark AS dense_place,
       percent_rank() OVER by_mark AS relative_place,
       cume_dist() OVER by_mark AS share_at_or_above, (ntile(4) OVER by_id)::INT AS quartile
FROM attempts WHERE course IS NOT NULL AND mark IS NOT NULL
WINDOW by_mark AS (PARTITION BY course ORDER BY mark DESC),
       by_id AS (PARTITION BY course ORDER BY mark DESC, attempt_id)
