SELECT name || (length(name) % 10) AS newname, 'bj' || (length(name) % 10) AS city, age, score
FROM scores
