SELECT name, city, tier
FROM learners WHERE name IN (SELECT name FROM activity WHERE action = 'pay' AND amount > 0)
