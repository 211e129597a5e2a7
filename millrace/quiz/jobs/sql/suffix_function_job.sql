SELECT event_id, name || '_new' AS newname, coalesce(os, 'null') || '_new' AS new_os FROM activity
