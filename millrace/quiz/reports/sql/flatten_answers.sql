SELECT attempt_id, position, course, answer.topic, answer.points, answer.seconds
FROM (SELECT *, unnest(range(len(answers)))::INT AS position, unnest(answers) AS answer FROM attempts)
