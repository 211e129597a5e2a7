WITH starts AS (SELECT name, course FROM activity WHERE action = 'start')
SELECT name, course, count(*) FILTER (NOT absent) AS copies, bool_or(absent) AS only_in_archive
FROM (SELECT *, false AS absent FROM (SELECT name, course FROM attempts EXCEPT ALL FROM starts)
      UNION ALL SELECT *, true FROM (SELECT name, course FROM attempts EXCEPT FROM starts))
GROUP BY name, course
