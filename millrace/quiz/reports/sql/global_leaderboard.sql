SELECT (row_number() OVER (ORDER BY sum(total) DESC, name))::INT AS place, name,
       sum(total)::BIGINT AS total, count(*) AS records
FROM (SELECT DISTINCT * FROM scores) GROUP BY name QUALIFY place <= 100
