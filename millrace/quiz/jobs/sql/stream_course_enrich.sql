SELECT message_id, activity.name, activity.course, action,
       courses.course IS NOT NULL AS known_course, title, subject, tier
FROM activity
LEFT JOIN courses ON courses.course = activity.course
LEFT JOIN learners ON learners.name = activity.name
