SELECT date_trunc('second', arrived_at) AS batch_start, level,
       if(level = 'all', NULL, cities.province) AS province,
       if(level = 'city', learners.city, NULL) AS city,
       count(*) AS records, count(DISTINCT scores.name) AS people, sum(total)::BIGINT AS total
FROM scores
LEFT JOIN learners ON learners.name = scores.name
LEFT JOIN cities ON cities.city = learners.city
CROSS JOIN (VALUES ('city'), ('province'), ('all')) levels(level)
GROUP BY 1, 2, 3, 4
