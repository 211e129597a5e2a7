WITH ranked AS (
    SELECT name, mark, count(*) OVER (PARTITION BY name) AS n,
           row_number() OVER (PARTITION BY name ORDER BY mark) AS place
    FROM attempts WHERE name IS NOT NULL AND mark IS NOT NULL
)
SELECT name, n, avg(mark) AS trimmed_mean
FROM ranked WHERE place > n // 10 AND place <= n - n // 10 GROUP BY name, n
