SELECT event_time::DATE AS event_day, * EXCLUDE (os) FROM activity
