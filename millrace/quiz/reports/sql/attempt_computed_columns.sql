SELECT attempt_id, coalesce(codes.setting, 'other') AS setting,
       if(finished_at >= started_at, (epoch_us(finished_at) - epoch_us(started_at)) // 1000000, NULL)
           AS duration_seconds,
       CASE WHEN finished_at IS NULL THEN 'unfinished' WHEN mark IS NULL THEN 'unmarked'
            WHEN mark >= 60 THEN 'high' ELSE 'low' END AS outcome,
       coalesce(fee, 0)::DECIMAL(10,2) AS fee_due,
       if(isfinite(study_hours) AND study_hours <> 0, mark / study_hours, NULL) AS mark_per_hour
FROM attempts
LEFT JOIN (VALUES ('web', 'remote'), ('app', 'remote'), ('kiosk', 'on_site'), ('paper', 'on_site'))
    AS codes (channel, setting) USING (channel)
