SELECT DISTINCT topic, message_id, reason, field, payload FROM checked WHERE reason IS NOT NULL
