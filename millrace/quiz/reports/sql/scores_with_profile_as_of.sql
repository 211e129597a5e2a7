SELECT s.message_id, s.name, if(deleted, NULL, c.message_id) AS profile_message_id, city, points
FROM scores s LEFT JOIN profile_changes c ON c.name = s.name AND c.arrived_at <= s.arrived_at
QUALIFY row_number() OVER (
    PARTITION BY s.message_id ORDER BY c.arrived_at DESC, c.message_id DESC) = 1
