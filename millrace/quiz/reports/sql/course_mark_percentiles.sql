SELECT course, count(*) AS n, quantile_cont(mark, 0.25) AS p25, quantile_cont(mark, 0.5) AS p50,
       quantile_cont(mark, 0.75) AS p75, quantile_cont(mark, 0.95) AS p95
FROM attempts WHERE mark IS NOT NULL GROUP BY course
