SELECT name, length(name)::INT AS name_size, greatest(points, age) AS reach,
       (rating / 2)::FLOAT AS half_rating, if(active, balance * age, 0) AS weighted_balance,
       active AND age >= 18 AS active_adult, date_trunc('month', joined)::DATE AS month_joined,
       concat_ws('|', name, city, age, points, active, joined,
                 coalesce(doc ->> '$.labels.team', 'null'),
                 coalesce(doc ->> '$.labels.os', 'null')) AS card,
       NULL::VARCHAR AS "nothing"
FROM profiles
