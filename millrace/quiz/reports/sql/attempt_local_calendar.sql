SELECT attempt_id, coalesce(time_zone, 'UTC') AS zone,
       timezone(zone, timezone('UTC', started_at)) AS local_time,
       isodow(local_time)::INT AS weekday, week(local_time)::INT AS iso_week,
       quarter(local_time)::INT AS quarter, last_day(local_time) AS month_end,
       (started_at::DATE - joined_at::DATE)::INT AS member_days
FROM attempts
LEFT JOIN learners USING (name)
LEFT JOIN (FROM cities WHERE time_zone IN (SELECT name FROM pg_timezone_names())) USING (city)
WHERE started_at IS NOT NULL
