SELECT name, course, count(*) AS copies
FROM (SELECT name, course FROM activity WHERE action = 'start'
      INTERSECT ALL SELECT name, course FROM attempts)
GROUP BY ALL
