SELECT message_id, name, age, score FROM scores
