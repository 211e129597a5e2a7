SELECT message_id, name, age, total, city, tier FROM scores JOIN learners USING (name)
