SELECT message_id,
       if(reachable, replace(replace(replace(
           'name=' || url_encode(name) || '&course=' || url_encode(course)
           || '&os=' || url_encode(coalesce(os, 'null')),
           '%20', '+'), '%2A', '*'), '~', '%7E'), '') AS get_reply,
       if(reachable, '{"event_id":' || event_id || ',"name":' || to_json(name)
                     || ',"action":' || to_json(action) || '}', '') AS post_reply
FROM (
    SELECT *, name NOT IN (SELECT name FROM lookup_replies WHERE status IS NULL) AS reachable
    FROM activity
)
