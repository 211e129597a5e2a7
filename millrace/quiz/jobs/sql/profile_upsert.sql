SELECT name, city, points, arrived_at AS changed_at
FROM (FROM profile_changes UNION ALL SELECT name, NULL, NULL, false, city, points FROM learners)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY arrived_at DESC NULLS LAST, message_id DESC) = 1
    AND NOT deleted
