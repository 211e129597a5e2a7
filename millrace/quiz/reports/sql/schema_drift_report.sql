SELECT topic, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS kind,
       token IS NOT NULL AS declared, count(*) AS messages,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM member_parts LEFT JOIN declared USING (topic, field)
GROUP BY 1, 2, 3, 4
