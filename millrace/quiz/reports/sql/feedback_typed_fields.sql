SELECT form_id,
       if(regexp_full_match(stars, '[+-]?\d+(\.\d+)?'),
          try_cast(split_part(stars, '.', 1) AS INT), NULL) AS stars,
       if(regexp_full_match(paid, '[+-]?\d+(\.\d+)?'), try_cast(paid AS DECIMAL(10,2)), NULL) AS paid,
       CASE WHEN regexp_full_match(agreed, '(?i)t|true|y|yes|1') THEN true
            WHEN regexp_full_match(agreed, '(?i)f|false|n|no|0') THEN false END AS agreed,
       if(regexp_full_match(sent_on, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}'),
          try_strptime(sent_on, ['%Y-%m-%d', '%d/%m/%Y'])::DATE, NULL) AS sent_on
FROM (SELECT form_id, trim(COLUMNS('stars|paid|agreed|sent_on'), ' ') FROM feedback_forms)
