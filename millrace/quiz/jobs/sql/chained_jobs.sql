SELECT age, count(*) AS records, count(DISTINCT name) AS people,
       max(list_max(score)) AS top_best, avg(list_max(score)) AS mean_best
FROM scores WHERE list_max(score) IS NOT NULL GROUP BY age
