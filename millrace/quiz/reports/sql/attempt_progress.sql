SELECT attempt_id, name, lag(mark) OVER so_far AS previous_mark, lead(mark) OVER so_far AS next_mark,
       first_value(mark) OVER so_far AS first_mark,
       last_value(mark IGNORE NULLS) OVER so_far AS latest_mark,
       coalesce(sum(fee) OVER so_far, 0)::DECIMAL(20,2) AS running_fees,
       avg(mark) OVER (so_far ROWS 4 PRECEDING) AS moving_mean
FROM attempts WHERE name IS NOT NULL AND started_at IS NOT NULL
WINDOW so_far AS (PARTITION BY name ORDER BY started_at, attempt_id)
