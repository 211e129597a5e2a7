SELECT course, count(*) FILTER (action = 'open') AS opens,
       count(*) FILTER (action = 'start') AS starts, count(*) FILTER (action = 'hint') AS hints,
       count(*) FILTER (action = 'submit') AS submits, count(*) FILTER (action = 'pay') AS pays,
       count(*) FILTER (action = 'refund') AS refunds,
       count(*) - opens - starts - hints - submits - pays - refunds AS "others"
FROM activity GROUP BY course
