SELECT form_id, len(regexp_extract_all(body, 'TK-[0-9]{4,}'))::INT AS tickets,
       nullif(regexp_extract(body, 'TK-([0-9]{4,})', 1), '') AS first_ticket,
       regexp_replace(body, 'TK-[0-9]{4,}', 'TK-#', 'g') AS masked_body
FROM feedback_forms
