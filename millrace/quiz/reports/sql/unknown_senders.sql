SELECT message_id, arrived_at, name, age FROM scores ANTI JOIN learners USING (name)
